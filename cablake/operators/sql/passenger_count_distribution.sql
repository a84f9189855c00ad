-- Trips, share and mean ticket per passenger count and month.
SELECT pickup_month, passenger_count, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM silver_trips GROUP BY pickup_month, passenger_count
