-- Daily trips, revenue, tips and mean distance.
SELECT pickup_date, pickup_month, count(*) AS trip_count,
       round(sum(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue,
       round(sum(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_tips,
       round(avg(trip_distance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles
FROM silver_trips GROUP BY pickup_date, pickup_month
