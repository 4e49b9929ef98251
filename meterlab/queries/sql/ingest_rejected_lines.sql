WITH $parsed_files
SELECT * FROM rejected
