-- Trip keys held by two or more valid lines.
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
       count(*) AS copies, count(DISTINCT source_file) AS files,
       arg_min(source_file, (source_file, line_no)) AS kept_source_file,
       arg_min(line_no, (source_file, line_no)) AS kept_line_no,
       count(DISTINCT coalesce(payment_type::VARCHAR, 'null')) > 1 AS differing_payment
FROM typed_trips WHERE failed_rule IS NULL
GROUP BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
HAVING count(*) >= 2
