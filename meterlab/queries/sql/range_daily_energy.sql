WITH readings AS (FROM power_readings), $clean,
requests AS (FROM dashboard_requests), $selected
SELECT * FROM selected_days
