-- Trips and ticket per drop-off cell and pickup month.
SELECT pickup_month,
       round(dropoff_latitude::DECIMAL(18, 9), 2)::DOUBLE AS dropoff_lat_grid,
       round(dropoff_longitude::DECIMAL(18, 9), 2)::DOUBLE AS dropoff_lon_grid,
       count(*) AS trip_count,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM silver_trips GROUP BY 1, 2, 3
