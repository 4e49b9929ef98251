WITH readings AS (FROM power_readings), $merged,
sides AS (
    SELECT *, CASE WHEN voltage < 200 THEN 'low' WHEN voltage > 260 THEN 'high' END AS side,
           row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts)
               - row_number() OVER (PARTITION BY meter_id, side ORDER BY reading_ts) AS episode
    FROM merged
)
SELECT meter_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, side, count(*) AS n_rows,
       if(side = 'low', min(voltage), max(voltage)) AS worst_voltage
FROM sides
WHERE side IS NOT NULL
GROUP BY meter_id, side, episode
