-- Trips and revenue of the seven calendar days ending on each trip day.
WITH d AS (
    SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS revenue FROM silver_trips GROUP BY pickup_date
)
SELECT a.pickup_date, a.trip_count, sum(b.trip_count) AS trips_7d,
       round(sum(b.revenue)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_7d,
       sum(b.trip_count) / 7.0 AS avg_daily_trips_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_date, a.trip_count
