SELECT meter_id, count(*) AS n_rows, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       count(*) - count(global_active_power) AS missing
FROM power_readings
GROUP BY meter_id
