WITH readings AS (FROM power_readings), $clean
SELECT meter_id, reading_ts, total_wh / 1000 AS kwh, sub_metering_1 / 1000 AS sub1_kwh,
       sub_metering_2 / 1000 AS sub2_kwh, sub_metering_3 / 1000 AS sub3_kwh,
       unmetered_wh / 1000 AS unmetered_kwh, is_peak,
       if(is_peak, kwh, 0) AS peak_kwh, if(is_peak, 0, kwh) AS offpeak_kwh
FROM clean
