-- Average speed in miles per hour, NULL unless the duration is positive.
SELECT source_file, line_no,
       CASE WHEN trip_duration_min > 0 THEN trip_distance / (trip_duration_min / 60.0) END AS avg_speed_mph
FROM typed_trips
