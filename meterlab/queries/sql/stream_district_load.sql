SELECT district_id, window_start, count(*) AS n_rows, avg(global_active_power) AS avg_kw,
       max(global_active_power) AS max_kw, min(voltage) AS min_voltage
FROM (
    SELECT *,
           time_bucket(INTERVAL 30 MINUTE, reading_ts) - to_minutes(unnest([0, 30])) AS window_start
    FROM power_readings JOIN meters USING (meter_id)
    WHERE district_id IS NOT NULL AND global_active_power IS NOT NULL
)
GROUP BY district_id, window_start
