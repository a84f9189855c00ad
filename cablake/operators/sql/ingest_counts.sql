-- Data lines per selected landing CSV file.
SELECT f.file_name AS source_file, count(t.line_no) AS rows_loaded
FROM landing_files f LEFT JOIN trip_records t ON t.source_file = f.file_name
WHERE f.file_name LIKE '%.csv' AND NOT starts_with(f.file_name, '_') AND NOT starts_with(f.file_name, '.')
GROUP BY f.file_name
