WITH readings AS (FROM power_readings), $clean
SELECT meter_id, count(*) FILTER (unmetered_wh < 0) AS negative_rows,
       round_even(round(1e5 * negative_rows / count(*), 6), 0) / 1e3 AS negative_pct
FROM clean
GROUP BY meter_id
