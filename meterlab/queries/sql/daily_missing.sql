SELECT meter_id, day, coalesce(n, 0) AS missing_rows
FROM (
    SELECT meter_id, unnest(generate_series(
               min(reading_ts)::DATE, max(reading_ts)::DATE, INTERVAL 1 DAY
           ))::DATE AS day
    FROM power_readings
    GROUP BY meter_id
) LEFT JOIN (
    SELECT meter_id, reading_ts::DATE AS day, count(*) - count(global_active_power) AS n
    FROM power_readings
    GROUP BY meter_id, day
) USING (meter_id, day)
