WITH readings AS (FROM power_readings), $clean
SELECT meter_id, month, round(round(sum(kw / 60) * 10, 8)) / 10 AS total_kwh
FROM clean
GROUP BY meter_id, month
