SELECT received_ts::DATE AS received_day, count(*) AS n_updates,
       count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay BETWEEN 0 AND 900) AS n_prompt,
       count(*) FILTER (delay > 900) AS n_late,
       count(*) FILTER (reading_ts < date_trunc('month', received_ts)) AS n_past_month,
       max(delay) AS max_delay_s
FROM (
    SELECT DISTINCT *, (epoch_us(received_ts) - epoch_us(reading_ts)) / 1e6 AS delay
    FROM reading_updates
)
GROUP BY received_day
