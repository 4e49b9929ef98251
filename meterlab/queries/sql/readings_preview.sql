SELECT * FROM power_readings ORDER BY ALL NULLS LAST LIMIT 5
