WITH readings AS (FROM power_readings), $merged, $updated
SELECT *, 'stored' AS origin FROM merged ANTI JOIN winners USING (meter_id, reading_ts)
UNION ALL BY NAME
SELECT winners.* EXCLUDE (update_id, received_ts, withdrawn),
       if(merged.meter_id IS NULL, 'inserted', 'updated') AS origin
FROM winners LEFT JOIN merged USING (meter_id, reading_ts)
WHERE NOT withdrawn
