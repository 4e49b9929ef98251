WITH readings AS (FROM power_readings), $clean
SELECT meter_id, hour_of_day, round(round(avg(kw) * 1e3, 6)) / 1e3 AS avg_active_kw
FROM clean
GROUP BY meter_id, hour_of_day
