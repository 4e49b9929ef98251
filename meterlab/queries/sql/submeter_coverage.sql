WITH readings AS (FROM power_readings), $clean
SELECT meter_id, round_even(round(share * 10, 8), 0) / 10 AS covered_pct,
       round_even(round((100 - share) * 10, 8), 0) / 10 AS unmetered_pct
FROM (
    SELECT meter_id, 100 * coalesce(sum(submeter_sum_wh), 0) / nullif(sum(total_wh), 0) AS share
    FROM clean
    GROUP BY meter_id
)
