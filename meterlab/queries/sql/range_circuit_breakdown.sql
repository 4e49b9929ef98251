WITH readings AS (FROM power_readings), $clean,
requests AS (FROM dashboard_requests), $selected,
circuits AS (
    SELECT request_id, meter_id, circuit, coalesce(wh, 0) / 1000 AS kwh,
           sum(wh / 1000) OVER (PARTITION BY request_id) AS all_kwh
    FROM (
        SELECT request_id, meter_id, sum(sub_metering_1) AS kitchen, sum(sub_metering_2) AS laundry,
               sum(sub_metering_3) AS water_heater_ac, sum(unmetered_wh) AS unmetered
        FROM requests LEFT JOIN selected USING (request_id, meter_id)
        GROUP BY request_id, meter_id
    ) UNPIVOT INCLUDE NULLS (wh FOR circuit IN (kitchen, laundry, water_heater_ac, unmetered))
)
SELECT request_id, meter_id, circuit, kwh,
       if(round(all_kwh, 9) <> 0, round_even(round(1e3 * kwh / all_kwh, 8), 0) / 10, NULL) AS pct,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(kwh, 9), circuit))::INT
           AS position
FROM circuits
