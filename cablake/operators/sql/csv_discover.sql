-- Landing files a load reads.
SELECT file_name, landed_at FROM landing_files
WHERE file_name LIKE '%.csv' AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
