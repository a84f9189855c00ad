-- The five busiest hours per month, ties to the earlier hour.
SELECT pickup_month, pickup_hour, trip_count, rank::INTEGER AS rank FROM (
    SELECT pickup_month, pickup_hour, count(*) AS trip_count,
           row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pickup_hour) AS rank
    FROM silver_trips GROUP BY pickup_month, pickup_hour
) WHERE rank <= 5
