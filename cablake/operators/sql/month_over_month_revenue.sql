-- Monthly revenue beside the previous month with trips.
WITH m AS (
    SELECT pickup_month, count(*) AS trip_count, sum(total_amount) AS total_revenue
    FROM silver_trips GROUP BY pickup_month
), p AS (
    SELECT *, lag(pickup_month) OVER (ORDER BY pickup_month) AS prev_month,
              lag(total_revenue) OVER (ORDER BY pickup_month) AS prev_total_revenue,
              lag(trip_count) OVER (ORDER BY pickup_month) AS prev_trip_count
    FROM m
)
SELECT pickup_month, trip_count,
       round(total_revenue::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue, prev_month,
       round(prev_total_revenue::DECIMAL(38, 9), 2)::DOUBLE AS prev_total_revenue,
       CASE WHEN prev_total_revenue <> 0 THEN (total_revenue - prev_total_revenue) / prev_total_revenue END AS revenue_change,
       CASE WHEN prev_trip_count <> 0 THEN (trip_count - prev_trip_count) / prev_trip_count::DOUBLE END AS trip_change
FROM p
