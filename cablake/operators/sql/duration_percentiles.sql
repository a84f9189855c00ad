-- Exact nearest-rank percentiles of trip duration per month.
SELECT pickup_month, count(*) AS trip_count,
       quantile_disc(trip_duration_min, 0.5) AS p50_duration_min,
       quantile_disc(trip_duration_min, 0.9) AS p90_duration_min,
       quantile_disc(trip_duration_min, 0.99) AS p99_duration_min
FROM silver_trips GROUP BY pickup_month
