WITH readings AS (FROM power_readings), $outages
SELECT meter_id, start_ts, alert_ts, resumed_ts AS cleared_ts FROM outages
