WITH readings AS (FROM power_readings), $clean, $report_tables
SELECT meter_id, day, day IS NULL AS is_total, sum(total) AS total_kwh, sum(peak) AS peak_kwh,
       sum(offpeak) AS offpeak_kwh, sum(0.20 * peak + 0.12 * offpeak) AS cost_eur
FROM report_days
WHERE month = '2008-03'
GROUP BY meter_id, ROLLUP (day)
