-- Pickup point rounded to two decimals, halves away from zero on the decimal value.
SELECT source_file, line_no,
       round(pickup_latitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lat_grid,
       round(pickup_longitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lon_grid
FROM typed_trips
