-- Trips, ticket, duration and speed per distance band and month.
WITH b AS (
    SELECT *, CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
                   WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10'
                   WHEN trip_distance < 20 THEN '10-20' ELSE '20+' END AS distance_band,
              CASE WHEN trip_distance < 1 THEN 1 WHEN trip_distance < 2 THEN 2 WHEN trip_distance < 5 THEN 3
                   WHEN trip_distance < 10 THEN 4 WHEN trip_distance < 20 THEN 5 ELSE 6 END AS band_order
    FROM silver_trips
)
SELECT pickup_month, distance_band, band_order::INTEGER AS band_order, count(*) AS trip_count,
       round(avg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount,
       round(avg(trip_duration_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_min,
       round(avg(avg_speed_mph)::DECIMAL(38, 9), 2)::DOUBLE AS avg_speed_mph
FROM b GROUP BY pickup_month, distance_band, band_order
