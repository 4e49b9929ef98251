WITH readings AS (FROM power_readings), $clean
SELECT meter_id, hour_of_day, avg(kw) FILTER (NOT is_weekend) AS weekday,
       avg(kw) FILTER (is_weekend) AS weekend
FROM clean
WHERE kw IS NOT NULL
GROUP BY meter_id, hour_of_day
