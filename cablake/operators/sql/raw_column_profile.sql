-- Per delivered column: rows, NULLs, unparsable values and the longest value.
SELECT 'VendorID' AS column_name, count(*) AS rows, count(*) - count(VendorID) AS null_count,
       count(*) FILTER (WHERE VendorID IS NOT NULL AND NOT (regexp_full_match(trim(VendorID), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(regexp_extract(trim(VendorID), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(VendorID), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) IS NOT NULL)) AS bad_count,
       max(length(VendorID))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) AS rows, count(*) - count(tpep_pickup_datetime) AS null_count,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND NOT (regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') AND TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS bad_count,
       max(length(tpep_pickup_datetime))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) AS rows, count(*) - count(tpep_dropoff_datetime) AS null_count,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NOT NULL AND NOT (regexp_full_match(trim(tpep_dropoff_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') AND TRY_CAST(replace(trim(tpep_dropoff_datetime), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS bad_count,
       max(length(tpep_dropoff_datetime))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) AS rows, count(*) - count(passenger_count) AS null_count,
       count(*) FILTER (WHERE passenger_count IS NOT NULL AND NOT (regexp_full_match(trim(passenger_count), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(regexp_extract(trim(passenger_count), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(passenger_count), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) IS NOT NULL)) AS bad_count,
       max(length(passenger_count))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) AS rows, count(*) - count(trip_distance) AS null_count,
       count(*) FILTER (WHERE trip_distance IS NOT NULL AND NOT (regexp_full_match(trim(trip_distance), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(trip_distance) AS DOUBLE)), false))) AS bad_count,
       max(length(trip_distance))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'pickup_longitude' AS column_name, count(*) AS rows, count(*) - count(pickup_longitude) AS null_count,
       count(*) FILTER (WHERE pickup_longitude IS NOT NULL AND NOT (regexp_full_match(trim(pickup_longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(pickup_longitude) AS DOUBLE)), false))) AS bad_count,
       max(length(pickup_longitude))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'pickup_latitude' AS column_name, count(*) AS rows, count(*) - count(pickup_latitude) AS null_count,
       count(*) FILTER (WHERE pickup_latitude IS NOT NULL AND NOT (regexp_full_match(trim(pickup_latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(pickup_latitude) AS DOUBLE)), false))) AS bad_count,
       max(length(pickup_latitude))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'RatecodeID' AS column_name, count(*) AS rows, count(*) - count(RatecodeID) AS null_count,
       count(*) FILTER (WHERE RatecodeID IS NOT NULL AND NOT (regexp_full_match(trim(RatecodeID), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(regexp_extract(trim(RatecodeID), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(RatecodeID), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) IS NOT NULL)) AS bad_count,
       max(length(RatecodeID))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(*) AS rows, count(*) - count(store_and_fwd_flag) AS null_count,
       count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL AND trim(store_and_fwd_flag) NOT IN ('Y', 'N')) AS bad_count,
       max(length(store_and_fwd_flag))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'dropoff_longitude' AS column_name, count(*) AS rows, count(*) - count(dropoff_longitude) AS null_count,
       count(*) FILTER (WHERE dropoff_longitude IS NOT NULL AND NOT (regexp_full_match(trim(dropoff_longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(dropoff_longitude) AS DOUBLE)), false))) AS bad_count,
       max(length(dropoff_longitude))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'dropoff_latitude' AS column_name, count(*) AS rows, count(*) - count(dropoff_latitude) AS null_count,
       count(*) FILTER (WHERE dropoff_latitude IS NOT NULL AND NOT (regexp_full_match(trim(dropoff_latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(dropoff_latitude) AS DOUBLE)), false))) AS bad_count,
       max(length(dropoff_latitude))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS rows, count(*) - count(payment_type) AS null_count,
       count(*) FILTER (WHERE payment_type IS NOT NULL AND NOT (regexp_full_match(trim(payment_type), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND TRY_CAST(regexp_extract(trim(payment_type), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(payment_type), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) IS NOT NULL)) AS bad_count,
       max(length(payment_type))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) AS rows, count(*) - count(fare_amount) AS null_count,
       count(*) FILTER (WHERE fare_amount IS NOT NULL AND NOT (regexp_full_match(trim(fare_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(fare_amount) AS DOUBLE)), false))) AS bad_count,
       max(length(fare_amount))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'extra' AS column_name, count(*) AS rows, count(*) - count(extra) AS null_count,
       count(*) FILTER (WHERE extra IS NOT NULL AND NOT (regexp_full_match(trim(extra), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(extra) AS DOUBLE)), false))) AS bad_count,
       max(length(extra))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'mta_tax' AS column_name, count(*) AS rows, count(*) - count(mta_tax) AS null_count,
       count(*) FILTER (WHERE mta_tax IS NOT NULL AND NOT (regexp_full_match(trim(mta_tax), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(mta_tax) AS DOUBLE)), false))) AS bad_count,
       max(length(mta_tax))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) AS rows, count(*) - count(tip_amount) AS null_count,
       count(*) FILTER (WHERE tip_amount IS NOT NULL AND NOT (regexp_full_match(trim(tip_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(tip_amount) AS DOUBLE)), false))) AS bad_count,
       max(length(tip_amount))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) AS rows, count(*) - count(tolls_amount) AS null_count,
       count(*) FILTER (WHERE tolls_amount IS NOT NULL AND NOT (regexp_full_match(trim(tolls_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(tolls_amount) AS DOUBLE)), false))) AS bad_count,
       max(length(tolls_amount))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) AS rows, count(*) - count(improvement_surcharge) AS null_count,
       count(*) FILTER (WHERE improvement_surcharge IS NOT NULL AND NOT (regexp_full_match(trim(improvement_surcharge), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(improvement_surcharge) AS DOUBLE)), false))) AS bad_count,
       max(length(improvement_surcharge))::INTEGER AS max_length
FROM trip_records
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS rows, count(*) - count(total_amount) AS null_count,
       count(*) FILTER (WHERE total_amount IS NOT NULL AND NOT (regexp_full_match(trim(total_amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND coalesce(isfinite(TRY_CAST(trim(total_amount) AS DOUBLE)), false))) AS bad_count,
       max(length(total_amount))::INTEGER AS max_length
FROM trip_records
