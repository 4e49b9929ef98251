-- The merged rows, numbered and labelled with their run of present or missing power.
numbered AS (
    SELECT *,
           global_active_power IS NULL AS is_missing,
           row_number() OVER series AS row_no,
           lead(reading_ts) OVER series AS next_ts,
           (global_active_power IS NULL) IS DISTINCT FROM
               lag(global_active_power IS NULL) OVER series AS starts_run
    FROM merged
    WINDOW series AS (PARTITION BY meter_id ORDER BY reading_ts)
),
runs AS (
    SELECT *, count(*) OVER (PARTITION BY meter_id, gap_id) AS run_size
    FROM (
        SELECT *, sum(starts_run::INT) OVER (PARTITION BY meter_id ORDER BY row_no) AS gap_id
        FROM numbered
    )
)
