-- Lines not reaching silver per delivery month and reason, with their share of the month's lines.
WITH o AS (
    SELECT coalesce(nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1), ''), 'unknown') AS ref_month, outcome
    FROM line_outcomes
), m AS (
    SELECT ref_month, outcome, count(*) AS rows FROM o GROUP BY ref_month, outcome
)
SELECT ref_month, outcome AS reason, rows, rows / sum(rows) OVER (PARTITION BY ref_month) AS line_share
FROM m QUALIFY outcome <> 'kept'
