-- One row per meter and timestamp of `readings`, with each measure's largest value.
merged AS (
    SELECT meter_id, reading_ts, max(COLUMNS(* EXCLUDE (meter_id, reading_ts)))
    FROM readings
    GROUP BY meter_id, reading_ts
)
