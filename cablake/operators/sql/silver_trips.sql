-- Silver trips in DuckDB: valid typed lines, one per trip key, the copy with
-- the smallest (source_file, line_no) surviving.  Reads the view typed_trips.
SELECT * EXCLUDE (failed_rule, rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
        ORDER BY source_file, line_no) AS rn
    FROM typed_trips
    WHERE failed_rule IS NULL
)
WHERE rn = 1
