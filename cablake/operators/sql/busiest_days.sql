-- The five busiest days per month, ties to the earlier date.
SELECT pickup_month, rank::INTEGER AS rank, pickup_date, trip_count,
       round(revenue::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue
FROM (
    SELECT pickup_month, pickup_date, count(*) AS trip_count, sum(total_amount) AS revenue,
           row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pickup_date) AS rank
    FROM silver_trips GROUP BY pickup_month, pickup_date
) WHERE rank <= 5
