WITH $powers,
demands AS (
    SELECT district_id, meter_id, strftime(reading_ts, '%Y-%m') AS month,
           date_trunc('hour', reading_ts) AS hour_ts, avg(kw) AS kw
    FROM powers JOIN meters USING (meter_id)
    WHERE district_id IS NOT NULL
    GROUP BY ALL
),
together AS (
    SELECT district_id, month, hour_ts AS peak_hour, sum(kw) AS peak_kw, count(*) AS n_meters
    FROM demands
    GROUP BY district_id, month, hour_ts
    QUALIFY row_number() OVER (
        PARTITION BY district_id, month ORDER BY round(sum(kw), 9) DESC, hour_ts
    ) = 1
),
apart AS (
    SELECT district_id, month, sum(kw) AS separate_peaks_kw
    FROM (SELECT district_id, month, meter_id, max(kw) AS kw FROM demands GROUP BY ALL)
    GROUP BY district_id, month
)
SELECT * FROM together JOIN apart USING (district_id, month)
