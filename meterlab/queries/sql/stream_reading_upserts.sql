WITH $updated
SELECT meter_id, reading_ts, * EXCLUDE (meter_id, reading_ts, received_ts, withdrawn)
FROM winners
WHERE NOT withdrawn
