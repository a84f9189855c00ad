-- Trips per delivery month and pickup month.
WITH r AS (
    SELECT *, coalesce(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') AS ref_month
    FROM silver_trips
)
SELECT ref_month, pickup_month, count(*) AS trip_count,
       CASE WHEN ref_month <> 'unknown' THEN pickup_month < ref_month END AS is_late,
       CASE WHEN ref_month <> 'unknown' THEN pickup_month > ref_month END AS is_early
FROM r GROUP BY ref_month, pickup_month
