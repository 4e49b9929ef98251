WITH readings AS (FROM power_readings), $clean, $report_tables,
chosen AS (
    SELECT meter_id, min_days, max(month) FILTER (n_power >= min_days * 1440) AS month
    FROM (SELECT *, unnest([25, 1]) AS min_days FROM summaries)
    GROUP BY meter_id, min_days
)
SELECT * EXCLUDE (n_power) FROM chosen LEFT JOIN summaries USING (meter_id, month)
