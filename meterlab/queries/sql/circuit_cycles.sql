WITH readings AS (FROM power_readings), $merged,
steps AS (
    SELECT *,
           coalesce(
               wh >= 5 AND lag(wh) OVER series >= 5
               AND reading_ts <= lag(reading_ts) OVER series + INTERVAL 60 SECOND, false
           ) AS continues
    FROM (
        SELECT meter_id, reading_ts, sub_metering_1 AS kitchen, sub_metering_2 AS laundry,
               sub_metering_3 AS water_heater_ac
        FROM merged
    ) UNPIVOT INCLUDE NULLS (wh FOR circuit IN (kitchen, laundry, water_heater_ac))
    WINDOW series AS (PARTITION BY meter_id, circuit ORDER BY reading_ts)
),
numbered AS (
    SELECT *,
           sum((NOT continues)::INT) OVER (PARTITION BY meter_id, circuit ORDER BY reading_ts) AS n
    FROM steps
)
SELECT meter_id, circuit, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts,
       count(*) AS n_rows, sum(wh) / 1000 AS kwh,
       0.08 * sum(if(hour(reading_ts) BETWEEN 6 AND 21, wh, 0)) / 1000 AS savings_eur
FROM numbered
GROUP BY meter_id, circuit, n
HAVING n_rows >= 5
