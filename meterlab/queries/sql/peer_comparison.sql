WITH $powers,
homes AS (
    SELECT meter_id, year(reading_ts)::INT AS year,
           coalesce(nullif(lower(trim(dwelling, ' ')), ''), 'unknown') AS dwelling,
           avg(kw) AS avg_kw
    FROM powers LEFT JOIN meters USING (meter_id)
    GROUP BY ALL
)
SELECT *, count(*) OVER peers AS n_peers, median(avg_kw) OVER peers AS peer_median_kw,
       rank() OVER (peers ORDER BY round(avg_kw, 9)) AS position
FROM homes
WINDOW peers AS (PARTITION BY dwelling, year)
