-- Greatest and mean number of trips under way in each clock hour.
WITH spans AS (
    SELECT CAST(floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS b, CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT) AS e
    FROM silver_trips
),
parts AS (
    SELECT h, greatest(b, h * 3600) AS b, least(e, h * 3600 + 3600) AS e
    FROM (SELECT b, e, unnest(range(b // 3600, (e - 1) // 3600 + 1)) AS h FROM spans WHERE b < e)
),
-- The number of trips only grows at a pickup or at the start of an hour.
moments AS (
    SELECT m.h, m.b, count(*) AS n
    FROM (SELECT DISTINCT h, b FROM parts) m JOIN parts p ON p.h = m.h AND p.b <= m.b AND m.b < p.e
    GROUP BY ALL
),
busy AS (SELECT h, sum(e - b) / 3600 AS avg_trips FROM parts GROUP BY h)
SELECT to_timestamp(h * 3600) AT TIME ZONE 'UTC' AS hour_start, max(n) AS peak_trips, any_value(avg_trips) AS avg_trips
FROM moments JOIN busy USING (h)
GROUP BY h
