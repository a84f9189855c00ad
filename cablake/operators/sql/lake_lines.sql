-- Lines of the raw layer after a load: every delivered CSV line, plus the
-- stored lines of delivery months the load does not replace.
WITH delivered AS (
    SELECT * FROM trip_records
    WHERE source_file IN (SELECT file_name FROM landing_files WHERE file_name LIKE '%.csv'
                          AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))
)
SELECT * FROM delivered
UNION ALL
SELECT source_file, line_no, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
       dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount
FROM raw_lake
WHERE ref_month NOT IN (
    SELECT DISTINCT coalesce(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') FROM delivered)
