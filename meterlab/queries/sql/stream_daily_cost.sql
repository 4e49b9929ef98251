WITH readings AS (FROM power_readings), $merged
SELECT meter_id, reading_ts::DATE AS day, count(*) AS n_readings,
       count(*) - count(global_active_power) AS missing_rows,
       coalesce(sum(global_active_power / 60), 0) AS total_kwh,
       coalesce(sum(global_active_power / 60) FILTER (hour(reading_ts) BETWEEN 6 AND 21), 0)
           AS peak_kwh,
       0.20 * peak_kwh + 0.12 * (total_kwh - peak_kwh) AS cost_eur
FROM merged
GROUP BY meter_id, day
