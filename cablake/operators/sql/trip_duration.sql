-- Duration in minutes between whole-second pickup and drop-off times.
SELECT source_file, line_no, trip_duration_min FROM typed_trips
