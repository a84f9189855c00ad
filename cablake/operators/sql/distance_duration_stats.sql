-- Monthly mean distance, duration and per-trip speed.
SELECT pickup_month,
       round(avg(trip_distance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles,
       round(avg(trip_duration_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_min,
       round(avg(avg_speed_mph)::DECIMAL(38, 9), 2)::DOUBLE AS avg_speed_mph
FROM silver_trips GROUP BY pickup_month
