-- Trips and average ticket per pickup cell and month.
SELECT pickup_month,
       round(pickup_latitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lat_grid,
       round(pickup_longitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lon_grid,
       count(*) AS trip_count,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM silver_trips GROUP BY 1, 2, 3
