-- Lines that pass the bounding_box rule (NULL fails).
SELECT source_file, line_no FROM typed_trips WHERE coalesce(pickup_latitude BETWEEN 40.40 AND 41.10 AND pickup_longitude BETWEEN -74.40 AND -73.50 AND dropoff_latitude BETWEEN 40.40 AND 41.10 AND dropoff_longitude BETWEEN -74.40 AND -73.50, false)
