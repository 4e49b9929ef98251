WITH readings AS (FROM power_readings), $clean,
hours AS (
    SELECT meter_id, hour_of_day AS busiest_hour, avg(kw) AS busiest_hour_kw
    FROM clean
    WHERE kw IS NOT NULL
    GROUP BY meter_id, hour_of_day
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY round(avg(kw), 9) DESC, hour_of_day
    ) = 1
),
day_types AS (
    SELECT meter_id, avg(kw) FILTER (NOT is_weekend) AS weekday_kw,
           avg(kw) FILTER (is_weekend) AS weekend_kw
    FROM clean
    GROUP BY meter_id
),
months AS (
    SELECT meter_id, month AS top_month, sum(energy) AS top_month_kwh
    FROM clean
    WHERE kw IS NOT NULL
    GROUP BY meter_id, month
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(sum(energy), 9) DESC, month) = 1
),
circuits AS (
    FROM (
        SELECT meter_id,
               sum(sub_metering_1) / 1000 AS kitchen, sum(sub_metering_2) / 1000 AS laundry,
               sum(sub_metering_3) / 1000 AS water_heater_ac, sum(unmetered_wh) / 1000 AS unmetered
        FROM clean
        GROUP BY meter_id
    ) UNPIVOT (top_circuit_kwh FOR top_circuit IN (kitchen, laundry, water_heater_ac, unmetered))
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY round(top_circuit_kwh, 9) DESC, top_circuit
    ) = 1
)
SELECT *
FROM hours
RIGHT JOIN day_types USING (meter_id)
LEFT JOIN months USING (meter_id)
LEFT JOIN circuits USING (meter_id)
