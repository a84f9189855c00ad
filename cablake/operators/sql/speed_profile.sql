-- Mean speed and duration per weekday and hour over all months.
SELECT pickup_dayofweek, pickup_hour, count(*) AS trip_count,
       round(avg(avg_speed_mph)::DECIMAL(38, 9), 2)::DOUBLE AS avg_speed_mph,
       round(avg(trip_duration_min)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_min,
       CASE pickup_dayofweek WHEN 1 THEN 'Domingo' WHEN 2 THEN 'Segunda-feira' WHEN 3 THEN 'Terca-feira'
                             WHEN 4 THEN 'Quarta-feira' WHEN 5 THEN 'Quinta-feira' WHEN 6 THEN 'Sexta-feira'
                             WHEN 7 THEN 'Sabado' END AS weekday_name
FROM silver_trips GROUP BY pickup_dayofweek, pickup_hour
