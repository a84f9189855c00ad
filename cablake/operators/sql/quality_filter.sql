-- Lines that pass all six rules.
SELECT source_file, line_no FROM typed_trips WHERE failed_rule IS NULL
