WITH readings AS (FROM power_readings), $clean, $report_tables,
resolved AS (
    SELECT report_id, meter_id, month_arg,
           CASE WHEN month_arg IS NULL THEN latest
                WHEN regexp_full_match(trim(month_arg, ' '), '\d{4}-(0[1-9]|1[0-2])')
                THEN trim(month_arg, ' ') END AS month
    FROM report_requests
    LEFT JOIN (
        SELECT meter_id, max(month) AS latest
        FROM summaries
        WHERE n_power >= 36000
        GROUP BY meter_id
    ) USING (meter_id)
)
SELECT report_id, meter_id,
       CASE WHEN n_power IS NOT NULL THEN 'ok'
            WHEN month IS NOT NULL THEN 'no_data'
            WHEN month_arg IS NULL THEN 'no_complete_month'
            ELSE 'bad_month' END AS status,
       month, total_kwh, total_cost_eur
FROM resolved LEFT JOIN summaries USING (meter_id, month)
