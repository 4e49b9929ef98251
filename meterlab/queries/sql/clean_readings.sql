WITH readings AS (FROM power_readings), $clean
SELECT meter_id, reading_ts, global_active_power, global_reactive_power, voltage, global_intensity,
       sub_metering_1, sub_metering_2, sub_metering_3, total_wh, submeter_sum_wh, unmetered_wh
FROM clean
