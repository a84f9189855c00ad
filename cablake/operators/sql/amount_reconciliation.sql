-- Clean trips whose total differs from the sum of their charges.
WITH s AS (
    SELECT source_file, line_no, total_amount,
           coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
           + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) AS parts
    FROM silver_trips
)
SELECT source_file, line_no, total_amount,
       round(parts::DECIMAL(38, 9), 2)::DOUBLE AS parts_sum,
       round((total_amount - parts)::DECIMAL(38, 9), 2)::DOUBLE AS difference
FROM s WHERE abs(total_amount - parts) > 0.005
