-- Trips, mean fare and distance and tolls per rate code and month.
SELECT pickup_month, ratecode_id, count(*) AS trip_count,
       round(avg(fare_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_fare_amount,
       round(avg(trip_distance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles,
       round(sum(tolls_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_tolls
FROM silver_trips GROUP BY pickup_month, ratecode_id
