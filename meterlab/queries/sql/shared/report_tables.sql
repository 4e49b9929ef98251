-- The rounded days of every meter and month, and the summaries worked out from them.
observed_days AS (
    SELECT meter_id, month, day, count(kw) AS n_power,
           round_even(round(sum(energy) * 1e3, 6), 0) / 1e3 AS total,
           round_even(round(sum(peak_energy) * 1e3, 6), 0) / 1e3 AS peak,
           round_even(round(sum(offpeak_energy) * 1e3, 6), 0) / 1e3 AS offpeak
    FROM clean
    GROUP BY meter_id, month, day
),
report_days AS (
    SELECT meter_id, month, day, n_power, coalesce(COLUMNS(['total', 'peak', 'offpeak']), 0)
    FROM (
        SELECT meter_id, month,
               unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM observed_days
        GROUP BY meter_id, month
    ) LEFT JOIN observed_days USING (meter_id, month, day)
),
summaries AS (
    SELECT meter_id, month, sum(n_power) AS n_power,
           sum(total) AS total_kwh, sum(peak) AS peak_kwh, sum(offpeak) AS offpeak_kwh,
           avg(total) AS avg_daily_kwh, max(total) AS peak_day_kwh,
           first(day ORDER BY total DESC, day) AS peak_day,
           0.20 * sum(peak) + 0.12 * sum(offpeak) AS total_cost_eur
    FROM report_days
    GROUP BY meter_id, month
)
