-- Trips between pickup and drop-off cells per month.
SELECT pickup_month,
       round(pickup_latitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lat_grid,
       round(pickup_longitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lon_grid,
       round(dropoff_latitude::DECIMAL(18, 9), 2)::DOUBLE AS dropoff_lat_grid,
       round(dropoff_longitude::DECIMAL(18, 9), 2)::DOUBLE AS dropoff_lon_grid,
       count(*) AS trip_count,
       round(avg(trip_distance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles,
       round(avg(trip_duration_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_min,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM silver_trips GROUP BY 1, 2, 3, 4, 5
