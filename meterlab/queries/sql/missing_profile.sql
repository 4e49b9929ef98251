SELECT meter_id, column_name, count(*) - count(value) AS missing_rows,
       round_even(round(1e4 * missing_rows / count(*), 7), 0) / 100 AS missing_pct
FROM power_readings
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (meter_id, reading_ts))))
GROUP BY meter_id, column_name
