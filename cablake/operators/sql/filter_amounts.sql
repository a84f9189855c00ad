-- Lines that pass the amounts rule (NULL fails).
SELECT source_file, line_no FROM typed_trips WHERE coalesce(fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0, false)
