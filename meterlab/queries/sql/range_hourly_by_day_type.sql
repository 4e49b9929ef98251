WITH readings AS (FROM power_readings), $clean,
requests AS (FROM dashboard_requests), $selected
SELECT request_id, meter_id, hour_of_day, avg(kw) FILTER (NOT is_weekend) AS weekday,
       avg(kw) FILTER (is_weekend) AS weekend
FROM selected
WHERE kw IS NOT NULL
GROUP BY request_id, meter_id, hour_of_day
