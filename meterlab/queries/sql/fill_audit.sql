WITH readings AS (FROM power_readings), $clean
SELECT meter_id, count(*) FILTER (was_missing) AS missing_before,
       count(*) - count(kw) AS missing_after
FROM clean
GROUP BY meter_id
