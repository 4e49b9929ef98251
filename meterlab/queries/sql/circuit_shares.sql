WITH readings AS (FROM power_readings), $clean,
circuits AS (
    SELECT meter_id, circuit, round(round(wh / 100, 8)) / 10 AS kwh
    FROM (
        SELECT meter_id, sum(sub_metering_1) AS kitchen, sum(sub_metering_2) AS laundry,
               sum(sub_metering_3) AS water_heater_ac, sum(unmetered_wh) AS unmetered
        FROM clean
        GROUP BY meter_id
    ) UNPIVOT INCLUDE NULLS (wh FOR circuit IN (kitchen, laundry, water_heater_ac, unmetered))
)
SELECT meter_id, circuit, kwh, round_even(round(1e3 * kwh / nullif(home_kwh, 0), 8), 0) / 10 AS pct
FROM (SELECT *, round(sum(kwh) OVER (PARTITION BY meter_id), 9) AS home_kwh FROM circuits)
