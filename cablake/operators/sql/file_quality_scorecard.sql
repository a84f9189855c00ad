-- Per delivered file: lines, kept, duplicates, rejected, kept share, off-month kept trips.
WITH f AS (
    SELECT *, coalesce(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') AS ref_month
    FROM line_outcomes
)
SELECT source_file, ref_month, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'kept') AS kept,
       count(*) FILTER (WHERE outcome = 'duplicate') AS duplicates,
       count(*) - count(*) FILTER (WHERE outcome = 'kept') - count(*) FILTER (WHERE outcome = 'duplicate') AS rejected,
       count(*) FILTER (WHERE outcome = 'kept') / count(*)::DOUBLE AS kept_share,
       CASE WHEN ref_month <> 'unknown'
            THEN count(*) FILTER (WHERE outcome = 'kept' AND pickup_month <> ref_month) END AS off_month
FROM f GROUP BY source_file, ref_month
