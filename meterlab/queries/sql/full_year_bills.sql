WITH readings AS (FROM power_readings), $clean, $years
SELECT meter_id, year, 0.18 * energy AS flat_bill_eur, cost AS tou_bill_eur
FROM years
WHERE year BETWEEN 2007 AND 2009
