-- One check row per landing file.
WITH f AS (
    SELECT *, (file_name LIKE '%.csv' AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')) AS is_csv,
           coalesce(nullif(regexp_extract(file_name, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') AS ref_month
    FROM landing_files
), c AS (
    SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file
), firsts AS (
    SELECT ref_month, min(landed_at) AS first_landed FROM f WHERE is_csv AND ref_month <> 'unknown' GROUP BY ref_month
)
SELECT f.file_name, f.is_csv, f.ref_month,
       coalesce(f.ref_month <> 'unknown' AND TRY_CAST(substr(f.ref_month, 6, 2) AS INTEGER) BETWEEN 1 AND 12, false) AS month_valid,
       coalesce(c.n, 0) AS data_rows,
       CASE WHEN f.header_line IS NOT NULL THEN list_sort(list_filter(
           ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance',
            'pickup_longitude', 'pickup_latitude', 'RatecodeID', 'store_and_fwd_flag', 'dropoff_longitude',
            'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount'],
           lambda x: NOT list_contains(list_transform(string_split(f.header_line, ','), lambda h: lower(trim(h))), lower(x))))
       END AS missing_columns,
       (f.is_csv AND f.ref_month <> 'unknown' AND coalesce(f.landed_at > fl.first_landed + INTERVAL 24 HOUR, false)) AS redelivered
FROM f LEFT JOIN c ON c.source_file = f.file_name LEFT JOIN firsts fl ON fl.ref_month = f.ref_month
