WITH readings AS (FROM power_readings), $clean
SELECT meter_id, hour_of_day, round_even(round(avg(kw) * 1e3, 6), 0) / 1e3 AS avg_active_kw
FROM clean
WHERE month = '2008-03'
GROUP BY meter_id, hour_of_day
