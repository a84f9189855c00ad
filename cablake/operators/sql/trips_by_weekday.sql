-- Trips per month and weekday, with the weekday name.
SELECT pickup_month, pickup_dayofweek, count(*) AS trip_count,
       CASE pickup_dayofweek WHEN 1 THEN 'Domingo' WHEN 2 THEN 'Segunda-feira' WHEN 3 THEN 'Terca-feira'
                             WHEN 4 THEN 'Quarta-feira' WHEN 5 THEN 'Quinta-feira' WHEN 6 THEN 'Sexta-feira'
                             WHEN 7 THEN 'Sabado' END AS weekday_name
FROM silver_trips GROUP BY pickup_month, pickup_dayofweek
