-- Pickup hour, weekday (1 = Sunday), date and month.
SELECT source_file, line_no, pickup_hour, pickup_dayofweek, pickup_date, pickup_month FROM typed_trips
