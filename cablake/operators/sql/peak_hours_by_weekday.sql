-- The three busiest hours per weekday and month.
SELECT pickup_month, pickup_dayofweek, rank::INTEGER AS rank, pickup_hour, trip_count,
       CASE pickup_dayofweek WHEN 1 THEN 'Domingo' WHEN 2 THEN 'Segunda-feira' WHEN 3 THEN 'Terca-feira'
                             WHEN 4 THEN 'Quarta-feira' WHEN 5 THEN 'Quinta-feira' WHEN 6 THEN 'Sexta-feira'
                             WHEN 7 THEN 'Sabado' END AS weekday_name
FROM (
    SELECT pickup_month, pickup_dayofweek, pickup_hour, count(*) AS trip_count,
           row_number() OVER (PARTITION BY pickup_month, pickup_dayofweek ORDER BY count(*) DESC, pickup_hour) AS rank
    FROM silver_trips GROUP BY pickup_month, pickup_dayofweek, pickup_hour
) WHERE rank <= 3
