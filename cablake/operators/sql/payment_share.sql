-- Share of trips and revenue per payment code within each month.
WITH g AS (
    SELECT pickup_month, payment_type, count(*) AS trip_count, sum(total_amount) AS revenue
    FROM silver_trips GROUP BY pickup_month, payment_type
)
SELECT pickup_month, payment_type,
       CASE payment_type WHEN 1 THEN 'Cartao de credito' WHEN 2 THEN 'Dinheiro' WHEN 3 THEN 'Sem cobranca'
                         WHEN 4 THEN 'Disputa' WHEN 5 THEN 'Desconhecido' WHEN 6 THEN 'Viagem anulada' END
           AS payment_type_label,
       trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY pickup_month) AS trip_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY pickup_month) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY pickup_month) END AS revenue_share
FROM g
