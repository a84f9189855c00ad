-- Lines that pass the passengers rule (NULL fails).
SELECT source_file, line_no FROM typed_trips WHERE coalesce(passenger_count > 0 AND passenger_count <= 6, false)
