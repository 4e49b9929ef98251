WITH steps AS (
    SELECT meter_id, reading_ts, count(*) AS n, count(global_active_power) AS n_power,
           reading_ts > INTERVAL 90 MINUTE
               + lag(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS after_silence
    FROM power_readings
    GROUP BY meter_id, reading_ts
)
SELECT meter_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, sum(n)::BIGINT AS n_rows,
       sum(n - n_power)::BIGINT AS missing_rows
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS id
    FROM steps
)
GROUP BY meter_id, id
