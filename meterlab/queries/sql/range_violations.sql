WITH readings AS (FROM power_readings), $clean
SELECT * FROM (
    SELECT meter_id,
           count(*) FILTER (voltage < 200 OR voltage > 260) AS voltage_out_of_range,
           count(*) FILTER (kw < 0) AS negative_active_power,
           count(*) FILTER (sub_metering_1 < 0 OR sub_metering_2 < 0 OR sub_metering_3 < 0)
               AS negative_sub_metering
    FROM clean
    GROUP BY meter_id
) UNPIVOT (n_rows FOR rule IN (COLUMNS(* EXCLUDE (meter_id))))
