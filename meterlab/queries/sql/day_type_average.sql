WITH readings AS (FROM power_readings), $clean
SELECT meter_id, if(is_weekend, 'weekend', 'weekday') AS day_type,
       round(round(avg(kw) * 1e3, 6)) / 1e3 AS avg_active_kw
FROM clean
GROUP BY meter_id, day_type
