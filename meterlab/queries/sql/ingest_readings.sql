WITH $parsed_files
SELECT * EXCLUDE (file_id) FROM loaded
