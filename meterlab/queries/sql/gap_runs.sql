WITH readings AS (FROM power_readings), $merged, $runs
SELECT meter_id, reading_ts, is_missing, gap_id::BIGINT AS gap_id,
       if(is_missing, run_size, NULL) AS gap_size, is_missing AND run_size <= 15 AS is_short_gap
FROM runs
