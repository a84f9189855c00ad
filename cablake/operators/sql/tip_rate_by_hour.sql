-- Tip over fare of card-paid trips per month and hour.
SELECT pickup_month, pickup_hour, count(*) AS trip_count,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_rate,
       round(avg(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip
FROM silver_trips WHERE payment_type = 1 GROUP BY pickup_month, pickup_hour
