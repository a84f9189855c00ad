-- Delivery month of each landing file from its name.
SELECT file_name, coalesce(nullif(regexp_extract(file_name, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') AS ref_month
FROM landing_files
