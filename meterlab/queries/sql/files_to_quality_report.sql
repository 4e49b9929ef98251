WITH $parsed_files, readings AS (SELECT * EXCLUDE (file_id) FROM loaded), $clean,
as_delivered AS (
    SELECT meter_id, sum(n)::BIGINT AS n_rows, sum(missing)::BIGINT AS missing_rows,
           first(day ORDER BY missing DESC, day) FILTER (missing > 0) AS worst_day
    FROM (
        SELECT meter_id, reading_ts::DATE AS day, count(*) AS n,
               count(*) - count(global_active_power) AS missing
        FROM readings
        GROUP BY ALL
    )
    GROUP BY meter_id
),
as_cleaned AS (
    SELECT meter_id, count(*) - count(kw) AS missing_after,
           count(*) FILTER (
               voltage < 200 OR voltage > 260 OR kw < 0
               OR sub_metering_1 < 0 OR sub_metering_2 < 0 OR sub_metering_3 < 0
           ) AS out_of_range_rows,
           count(*) FILTER (unmetered_wh < 0) AS unreconciled_rows,
           quantile_cont(unmetered_wh, 0.5) AS median_unmetered_wh,
           round_even(round(
               1000 * coalesce(sum(submeter_sum_wh), 0) / nullif(sum(total_wh), 0), 8
           ), 0) / 10 AS covered_pct
    FROM clean
    GROUP BY meter_id
)
FROM as_delivered JOIN as_cleaned USING (meter_id)
