SELECT DISTINCT meter_id, reading_ts, rule, value, district_id
FROM (
    SELECT meter_id, reading_ts, district_id, voltage AS voltage_out_of_range,
           global_active_power AS negative_active_power,
           least(sub_metering_1, sub_metering_2, sub_metering_3) AS negative_sub_metering
    FROM power_readings LEFT JOIN meters USING (meter_id)
) UNPIVOT (value FOR rule IN (COLUMNS(* EXCLUDE (meter_id, reading_ts, district_id))))
WHERE if(rule = 'voltage_out_of_range', value < 200 OR value > 260, value < 0)
