WITH $parsed_files
SELECT DISTINCT * EXCLUDE (file_id) FROM loaded
