-- Silver trips when files arrive over time: valid typed lines, one per trip
-- key, the copy from the earliest-landed file (then the smallest line)
-- surviving.  Reads the views typed_trips and landing_files.
SELECT * EXCLUDE (failed_rule, rn, landed_at)
FROM (
    SELECT t.*, f.landed_at, row_number() OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
        ORDER BY f.landed_at, t.source_file, t.line_no) AS rn
    FROM typed_trips t
    JOIN landing_files f ON f.file_name = t.source_file
    WHERE t.failed_rule IS NULL
      AND t.source_file LIKE '%.csv' AND NOT starts_with(t.source_file, '_') AND NOT starts_with(t.source_file, '.')
)
WHERE rn = 1
