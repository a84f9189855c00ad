-- Lines that pass the duration rule (NULL fails).
SELECT source_file, line_no FROM typed_trips WHERE coalesce(trip_duration_min > 0 AND trip_duration_min <= 240, false)
