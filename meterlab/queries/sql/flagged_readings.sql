WITH readings AS (FROM power_readings), $clean
SELECT * FROM (
    SELECT meter_id, reading_ts, voltage AS voltage_out_of_range, kw AS negative_active_power,
           least(sub_metering_1, sub_metering_2, sub_metering_3) AS negative_sub_metering,
           unmetered_wh AS parts_exceed_whole
    FROM clean
) UNPIVOT (value FOR rule IN (COLUMNS(* EXCLUDE (meter_id, reading_ts))))
WHERE if(rule = 'voltage_out_of_range', value < 200 OR value > 260, value < 0)
