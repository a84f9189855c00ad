-- Trips and average ticket per month and hour.
SELECT pickup_month, pickup_hour, count(*) AS trip_count,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM silver_trips GROUP BY pickup_month, pickup_hour
