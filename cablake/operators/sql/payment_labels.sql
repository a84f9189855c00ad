-- Payment code labels; unknown and NULL codes give NULL.
SELECT source_file, line_no, payment_type,
       CASE payment_type WHEN 1 THEN 'Cartao de credito' WHEN 2 THEN 'Dinheiro' WHEN 3 THEN 'Sem cobranca'
                         WHEN 4 THEN 'Disputa' WHEN 5 THEN 'Desconhecido' WHEN 6 THEN 'Viagem anulada' END
           AS payment_type_label
FROM typed_trips
