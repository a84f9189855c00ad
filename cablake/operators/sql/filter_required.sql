-- Lines that pass the required rule (NULL fails).
SELECT source_file, line_no FROM typed_trips WHERE coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AND pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL AND total_amount IS NOT NULL, false)
