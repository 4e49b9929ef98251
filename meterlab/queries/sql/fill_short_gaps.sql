WITH readings AS (FROM power_readings), $clean
SELECT * FROM estimates
