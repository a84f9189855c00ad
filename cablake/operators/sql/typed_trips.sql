-- Delivered trip lines typed and derived: the DuckDB statement of the
-- cleaning rules, used to check the Spark operators.  Reads the view
-- trip_records; one row per line.
WITH t AS (
    SELECT source_file, line_no,
           trim(VendorID) AS v, trim(tpep_pickup_datetime) AS pu, trim(tpep_dropoff_datetime) AS do_,
           trim(passenger_count) AS pc, trim(trip_distance) AS td,
           trim(pickup_longitude) AS plon, trim(pickup_latitude) AS plat,
           trim(RatecodeID) AS rc, store_and_fwd_flag,
           trim(dropoff_longitude) AS dlon, trim(dropoff_latitude) AS dlat,
           trim(payment_type) AS pt, trim(fare_amount) AS fa, trim(extra) AS ex, trim(mta_tax) AS mt,
           trim(tip_amount) AS ti, trim(tolls_amount) AS tl, trim(improvement_surcharge) AS isur,
           trim(total_amount) AS tot
    FROM trip_records
), typed AS (
    SELECT source_file, line_no,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(regexp_extract(v, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(v, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS vendor_id,
        CASE WHEN regexp_full_match(pu, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             THEN TRY_CAST(replace(pu, 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
        CASE WHEN regexp_full_match(do_, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
             THEN TRY_CAST(replace(do_, 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime,
        CASE WHEN regexp_full_match(pc, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(regexp_extract(pc, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(pc, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS passenger_count,
        CASE WHEN regexp_full_match(td, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(td AS DOUBLE)) THEN TRY_CAST(td AS DOUBLE) END AS trip_distance,
        CASE WHEN regexp_full_match(plon, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(plon AS DOUBLE)) THEN TRY_CAST(plon AS DOUBLE) END AS pickup_longitude,
        CASE WHEN regexp_full_match(plat, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(plat AS DOUBLE)) THEN TRY_CAST(plat AS DOUBLE) END AS pickup_latitude,
        CASE WHEN regexp_full_match(rc, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(regexp_extract(rc, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(rc, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS ratecode_id,
        store_and_fwd_flag,
        CASE WHEN regexp_full_match(dlon, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(dlon AS DOUBLE)) THEN TRY_CAST(dlon AS DOUBLE) END AS dropoff_longitude,
        CASE WHEN regexp_full_match(dlat, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(dlat AS DOUBLE)) THEN TRY_CAST(dlat AS DOUBLE) END AS dropoff_latitude,
        CASE WHEN regexp_full_match(pt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN TRY_CAST(regexp_extract(pt, '^([+-]?)', 1) || coalesce(nullif(regexp_extract(pt, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS payment_type,
        CASE WHEN regexp_full_match(fa, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(fa AS DOUBLE)) THEN TRY_CAST(fa AS DOUBLE) END AS fare_amount,
        CASE WHEN regexp_full_match(ex, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(ex AS DOUBLE)) THEN TRY_CAST(ex AS DOUBLE) END AS extra,
        CASE WHEN regexp_full_match(mt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(mt AS DOUBLE)) THEN TRY_CAST(mt AS DOUBLE) END AS mta_tax,
        CASE WHEN regexp_full_match(ti, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(ti AS DOUBLE)) THEN TRY_CAST(ti AS DOUBLE) END AS tip_amount,
        CASE WHEN regexp_full_match(tl, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(tl AS DOUBLE)) THEN TRY_CAST(tl AS DOUBLE) END AS tolls_amount,
        CASE WHEN regexp_full_match(isur, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(isur AS DOUBLE)) THEN TRY_CAST(isur AS DOUBLE) END AS improvement_surcharge,
        CASE WHEN regexp_full_match(tot, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AND isfinite(TRY_CAST(tot AS DOUBLE)) THEN TRY_CAST(tot AS DOUBLE) END AS total_amount
    FROM t
), derived AS (
    SELECT *,
        (floor(epoch_us(tpep_dropoff_datetime) / 1000000) - floor(epoch_us(tpep_pickup_datetime) / 1000000)) / 60.0 AS trip_duration_min,
        CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
        CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
        CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
        strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
    FROM typed
)
SELECT source_file, line_no, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, pickup_longitude, pickup_latitude, ratecode_id, store_and_fwd_flag,
       dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, trip_duration_min, pickup_hour,
       pickup_dayofweek, pickup_date,
       CASE WHEN trip_duration_min > 0 THEN trip_distance / (trip_duration_min / 60.0) END AS avg_speed_mph,
       pickup_month,
       CASE
         WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
              OR pickup_latitude IS NULL OR pickup_longitude IS NULL OR dropoff_latitude IS NULL
              OR dropoff_longitude IS NULL OR total_amount IS NULL THEN 'required'
         WHEN NOT coalesce(pickup_latitude BETWEEN 40.40 AND 41.10 AND pickup_longitude BETWEEN -74.40 AND -73.50
              AND dropoff_latitude BETWEEN 40.40 AND 41.10 AND dropoff_longitude BETWEEN -74.40 AND -73.50, false) THEN 'bounding_box'
         WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance'
         WHEN NOT coalesce(trip_duration_min > 0 AND trip_duration_min <= 240, false) THEN 'duration'
         WHEN NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false) THEN 'passengers'
         WHEN NOT coalesce(fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0, false) THEN 'amounts'
       END AS failed_rule
FROM derived
