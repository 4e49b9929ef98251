WITH readings AS (FROM power_readings), $clean
SELECT meter_id,
       round(round(sum(sub_metering_1) / 100, 8)) / 10 AS kitchen_kwh,
       round(round(sum(sub_metering_2) / 100, 8)) / 10 AS laundry_kwh,
       round(round(sum(sub_metering_3) / 100, 8)) / 10 AS water_heater_ac_kwh,
       round(round(sum(unmetered_wh) / 100, 8)) / 10 AS unmetered_kwh
FROM clean
GROUP BY meter_id
