-- The ten busiest pickup cells per month.
WITH c AS (
    SELECT pickup_month,
           round(pickup_latitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lat_grid,
           round(pickup_longitude::DECIMAL(18, 9), 2)::DOUBLE AS pickup_lon_grid,
           count(*) AS trip_count, avg(total_amount) AS avg_total
    FROM silver_trips GROUP BY 1, 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_month
                                 ORDER BY trip_count DESC, pickup_lat_grid ASC NULLS LAST, pickup_lon_grid ASC NULLS LAST) AS rank,
              trip_count / sum(trip_count) OVER (PARTITION BY pickup_month) AS share
    FROM c
)
SELECT pickup_month, rank::INTEGER AS rank, pickup_lat_grid, pickup_lon_grid, trip_count, share,
       round(avg_total::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM r WHERE rank <= 10
