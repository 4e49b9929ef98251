WITH readings AS (FROM power_readings), $clean,
requests AS (
    SELECT DISTINCT meter_id AS request_id, meter_id,
           DATE '2008-01-01' AS start_date, DATE '2008-12-31' AS end_date,
           0.20 AS peak_rate, 0.12 AS off_peak_rate, 6 AS peak_start, 22 AS peak_end
    FROM power_readings
),
$selected
SELECT * EXCLUDE (request_id) FROM kpis
