WITH readings AS (FROM power_readings), $clean, $report_tables
SELECT meter_id, day, total AS total_kwh, peak AS peak_kwh, offpeak AS offpeak_kwh
FROM report_days
WHERE month = '2008-03'
