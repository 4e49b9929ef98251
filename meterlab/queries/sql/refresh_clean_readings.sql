WITH $updated, readings AS (FROM updated), $clean
SELECT meter_id, month, count(*) AS n_rows, count(*) - count(kw) AS missing_rows,
       count(kw) FILTER (was_missing) AS filled_rows, sum(energy) AS total_kwh
FROM clean
GROUP BY meter_id, month
