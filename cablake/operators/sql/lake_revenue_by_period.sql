-- Monthly revenue of the lake after a load: delivered lines plus the stored
-- raw lines of months the delivery does not replace.  Reads the view
-- silver_trips built over lake_lines.
SELECT pickup_month, count(*) AS trip_count,
       round(sum(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue,
       round(sum(fare_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_fare,
       round(sum(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_tips,
       round(sum(tolls_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_tolls,
       round(avg(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip
FROM silver_trips GROUP BY pickup_month
