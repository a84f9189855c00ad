-- The raw layer after a load, without the load time: every delivered CSV
-- line with its delivery month, plus stored lines of months not delivered.
SELECT *, coalesce(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') AS ref_month
FROM lake_lines
