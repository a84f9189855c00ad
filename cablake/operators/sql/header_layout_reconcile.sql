-- Header columns of each CSV file by position, mapped to the canonical trip columns.
WITH h AS (
    SELECT file_name, unnest(string_split(header_line, ',')) AS name,
           generate_subscripts(string_split(header_line, ','), 1) AS position
    FROM landing_files
    WHERE header_line IS NOT NULL AND file_name LIKE '%.csv'
      AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
)
SELECT file_name, position::INTEGER AS position, trim(name) AS header_name,
       CASE lower(trim(name))
           WHEN 'vendorid' THEN 'vendor_id' WHEN 'ratecodeid' THEN 'ratecode_id'
           WHEN 'source_file' THEN 'source_file' WHEN 'line_no' THEN 'line_no'
           WHEN 'tpep_pickup_datetime' THEN 'tpep_pickup_datetime' WHEN 'tpep_dropoff_datetime' THEN 'tpep_dropoff_datetime'
           WHEN 'passenger_count' THEN 'passenger_count' WHEN 'trip_distance' THEN 'trip_distance'
           WHEN 'pickup_longitude' THEN 'pickup_longitude' WHEN 'pickup_latitude' THEN 'pickup_latitude'
           WHEN 'store_and_fwd_flag' THEN 'store_and_fwd_flag' WHEN 'dropoff_longitude' THEN 'dropoff_longitude'
           WHEN 'dropoff_latitude' THEN 'dropoff_latitude' WHEN 'payment_type' THEN 'payment_type'
           WHEN 'fare_amount' THEN 'fare_amount' WHEN 'extra' THEN 'extra' WHEN 'mta_tax' THEN 'mta_tax'
           WHEN 'tip_amount' THEN 'tip_amount' WHEN 'tolls_amount' THEN 'tolls_amount'
           WHEN 'improvement_surcharge' THEN 'improvement_surcharge' WHEN 'total_amount' THEN 'total_amount'
       END AS canonical_name
FROM h
