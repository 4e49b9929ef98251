WITH readings AS (FROM power_readings), $clean, $report_tables
SELECT meter_id, month, n_power >= 36000 AS is_complete, * EXCLUDE (meter_id, month, n_power)
FROM summaries
