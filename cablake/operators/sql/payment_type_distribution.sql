-- Trips, mean tip, revenue and label per payment code and month.
SELECT pickup_month, payment_type, count(*) AS trip_count,
       round(avg(tip_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_tip,
       round(sum(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue,
       CASE payment_type WHEN 1 THEN 'Cartao de credito' WHEN 2 THEN 'Dinheiro' WHEN 3 THEN 'Sem cobranca'
                         WHEN 4 THEN 'Disputa' WHEN 5 THEN 'Desconhecido' WHEN 6 THEN 'Viagem anulada' END
           AS payment_type_label
FROM silver_trips GROUP BY pickup_month, payment_type
