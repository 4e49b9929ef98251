WITH readings AS (FROM power_readings), $clean
SELECT meter_id, max(month) FILTER (n >= 36000) AS month
FROM (SELECT meter_id, month, count(kw) AS n FROM clean GROUP BY meter_id, month)
GROUP BY meter_id
