-- Survivors of deduplication.
SELECT source_file, line_no FROM silver_trips
