-- Lines that do not reach silver, with their text and reason.
SELECT r.*, o.outcome AS reason
FROM trip_records r JOIN line_outcomes o ON r.source_file = o.source_file AND r.line_no = o.line_no
WHERE o.outcome <> 'kept'
