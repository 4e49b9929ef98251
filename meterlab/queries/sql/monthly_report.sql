WITH readings AS (FROM power_readings), $clean, $report_tables
SELECT meter_id, month, 0.20::DOUBLE AS peak_rate, 0.12::DOUBLE AS off_peak_rate,
       * EXCLUDE (meter_id, month, n_power)
FROM summaries
WHERE month = '2008-03'
