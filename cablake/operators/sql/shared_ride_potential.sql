-- Trips with another trip on the same route at most ten minutes earlier or later.
WITH routes AS (
    SELECT pickup_month, pickup_hour, CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS t,
        round(pickup_latitude, 2) AS a, round(pickup_longitude, 2) AS b,
        round(dropoff_latitude, 2) AS c, round(dropoff_longitude, 2) AS d
    FROM silver_trips
),
gaps AS (
    SELECT pickup_month, pickup_hour, t - lag(t) OVER route AS before, lead(t) OVER route - t AS after
    FROM routes
    WINDOW route AS (PARTITION BY a, b, c, d ORDER BY t)
)
SELECT pickup_month, pickup_hour, count(*) AS trip_count,
    count(*) FILTER (before <= 600 OR after <= 600) AS shareable_trips,
    count(*) FILTER (before <= 600 OR after <= 600) / count(*) AS shareable_share
FROM gaps
GROUP BY ALL
