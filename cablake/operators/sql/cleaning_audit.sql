-- Rows read, kept and discarded.
SELECT count(*) AS rows_read, count(*) FILTER (WHERE outcome = 'kept') AS rows_kept,
       count(*) - count(*) FILTER (WHERE outcome = 'kept') AS rows_discarded,
       CASE WHEN count(*) > 0 THEN (count(*) - count(*) FILTER (WHERE outcome = 'kept')) / count(*)::DOUBLE END
           AS discarded_share
FROM line_outcomes
