-- Lines per file and outcome.
SELECT source_file, outcome, count(*) AS rows FROM line_outcomes GROUP BY source_file, outcome
