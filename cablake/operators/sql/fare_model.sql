-- Least-squares fare on distance and duration for standard-rate trips.
WITH t AS (
    SELECT fare_amount AS y, trip_distance AS x1, trip_duration_min AS x2 FROM silver_trips
    WHERE ratecode_id = 1
), m AS (
    SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
           covar_pop(x1, x1) * count(*) AS a11, covar_pop(x2, x2) * count(*) AS a22,
           covar_pop(x1, x2) * count(*) AS a12, covar_pop(x1, y) * count(*) AS b1,
           covar_pop(x2, y) * count(*) AS b2, covar_pop(y, y) * count(*) AS tyy
    FROM t
), s AS (
    SELECT *, (b1 * a22 - b2 * a12) / (a11 * a22 - a12 * a12) AS per_mile,
              (b2 * a11 - b1 * a12) / (a11 * a22 - a12 * a12) AS per_minute
    FROM m
)
SELECT n, my - per_mile * m1 - per_minute * m2 AS intercept, per_mile, per_minute,
       1 - (tyy - per_mile * b1 - per_minute * b2) / tyy AS r2
FROM s
