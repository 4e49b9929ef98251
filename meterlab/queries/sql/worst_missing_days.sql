SELECT meter_id, reading_ts::DATE AS day, count(*) AS missing_rows,
       (row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, day))::INT AS position
FROM power_readings
WHERE global_active_power IS NULL
GROUP BY meter_id, day
QUALIFY position <= 15
