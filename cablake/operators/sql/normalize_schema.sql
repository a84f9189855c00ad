-- Delivered lines with snake-case vendor and rate-code names.
SELECT source_file, line_no, VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID AS ratecode_id,
       store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount
FROM trip_records
