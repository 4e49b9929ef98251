WITH readings AS (FROM power_readings), $clean
SELECT meter_id, reading_ts, global_active_power, was_missing AND kw IS NOT NULL AS was_filled
FROM clean
