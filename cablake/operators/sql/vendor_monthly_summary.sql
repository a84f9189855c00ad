-- Trips, revenue, distance and store-and-forward share per vendor and month.
SELECT pickup_month, vendor_id, count(*) AS trip_count,
       round(sum(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue,
       round(avg(trip_distance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(*)::DOUBLE AS stored_share
FROM silver_trips GROUP BY pickup_month, vendor_id
