WITH readings AS (FROM power_readings), $outages,
marked AS (
    SELECT *, coalesce(start_ts > max(end_ts) OVER (
               PARTITION BY district_id ORDER BY start_ts, meter_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM outages JOIN meters USING (meter_id)
    WHERE district_id IS NOT NULL
)
SELECT district_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       count(DISTINCT meter_id) AS n_meters, count(*) AS n_outages
FROM (
    SELECT *,
           sum(opens::INT) OVER (PARTITION BY district_id ORDER BY start_ts, meter_id) AS incident
    FROM marked
)
GROUP BY district_id, incident
HAVING n_meters >= 2
