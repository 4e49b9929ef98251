WITH $parsed_files
SELECT file_id,
       if(file_id IN (SELECT file_id FROM rejected), 'refused', 'loaded') AS status,
       count(reading_ts) AS rows_loaded, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM (SELECT DISTINCT file_id FROM meter_file_lines) LEFT JOIN loaded USING (file_id)
GROUP BY file_id
