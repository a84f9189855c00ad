-- Hours whose trip count is unusual for their weekday and hour.
WITH h AS (
    SELECT pickup_date, pickup_hour, pickup_dayofweek, pickup_month, count(*) AS trip_count
    FROM silver_trips GROUP BY pickup_date, pickup_hour, pickup_dayofweek, pickup_month
), p AS (
    SELECT pickup_dayofweek, pickup_hour, avg(trip_count) AS expected, stddev_pop(trip_count) AS sd
    FROM h GROUP BY pickup_dayofweek, pickup_hour
)
SELECT h.pickup_date, h.pickup_hour, h.pickup_month, h.trip_count, p.expected,
       (h.trip_count - p.expected) / p.sd AS z
FROM h JOIN p USING (pickup_dayofweek, pickup_hour)
WHERE p.sd > 0 AND abs(h.trip_count - p.expected) > 2.5 * p.sd
