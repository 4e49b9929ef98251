WITH readings AS (FROM power_readings), $clean, $years
SELECT meter_id, year,
       round_even(round(0.5 * shiftable_energy * 0.08 * 100, 7), 0) / 100 AS savings_eur
FROM years
WHERE year BETWEEN 2007 AND 2009
