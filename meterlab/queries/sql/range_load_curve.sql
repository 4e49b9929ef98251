WITH readings AS (FROM power_readings), $clean,
requests AS (FROM dashboard_requests), $selected
SELECT request_id, meter_id, hour_of_day, avg(kw) AS avg_active_kw, in_peak AS is_peak
FROM selected
GROUP BY request_id, meter_id, hour_of_day, in_peak
