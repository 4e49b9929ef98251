WITH stamps AS (
    SELECT meter_id, reading_ts, sum(n) AS n, count(*) AS variants,
           date_trunc('minute', reading_ts) AS minute_ts,
           lag(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS previous_ts
    FROM (SELECT *, count(*) AS n FROM power_readings GROUP BY ALL)
    GROUP BY meter_id, reading_ts
)
SELECT meter_id, sum(n)::BIGINT AS n_rows, count(*) AS n_timestamps,
       count(*) FILTER (variants > 1) AS conflicting,
       count(*) FILTER (reading_ts <> minute_ts) AS off_minute,
       date_diff('minute', min(minute_ts), max(minute_ts)) + 1 - count(DISTINCT minute_ts)
           AS absent_minutes,
       max(epoch_us(reading_ts) - epoch_us(previous_ts)) / 1e6 AS longest_step_s
FROM stamps
GROUP BY meter_id
