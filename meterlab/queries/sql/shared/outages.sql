$merged,
$runs,
-- The runs of more than 15 rows without power.
outages AS (
    SELECT meter_id, gap_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts,
           count(*) AS n_rows,
           list(reading_ts ORDER BY reading_ts)[16] AS alert_ts,
           last(next_ts ORDER BY reading_ts) AS resumed_ts
    FROM runs
    WHERE is_missing AND run_size > 15
    GROUP BY meter_id, gap_id
)
