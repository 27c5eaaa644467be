WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT * EXCLUDE (line_id, run_id, tags, start_text) FROM valid_records
