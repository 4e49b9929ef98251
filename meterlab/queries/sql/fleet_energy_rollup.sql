WITH readings AS (FROM power_readings), $clean
SELECT grouping(district_id) = 1 AS all_districts, grouping(month) = 1 AS all_months,
       district_id, month, count(DISTINCT meter_id) AS n_meters,
       sum(energy) AS total_kwh, sum(peak_energy) AS peak_kwh, sum(cost) AS cost_eur
FROM clean LEFT JOIN meters USING (meter_id)
GROUP BY CUBE (district_id, month)
HAVING n_meters > 0
