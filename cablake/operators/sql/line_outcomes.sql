-- Every delivered line with its outcome: the first failed rule, 'duplicate'
-- or 'kept'.  Reads the views typed_trips and silver_trips.
SELECT t.*,
       CASE WHEN t.failed_rule IS NOT NULL THEN t.failed_rule
            WHEN s.line_no IS NOT NULL THEN 'kept'
            ELSE 'duplicate' END AS outcome
FROM typed_trips t
LEFT JOIN (SELECT source_file, line_no FROM silver_trips) s
       ON t.source_file = s.source_file AND t.line_no = s.line_no
