-- Lines that pass the distance rule (NULL fails).
SELECT source_file, line_no FROM typed_trips WHERE coalesce(trip_distance > 0, false)
