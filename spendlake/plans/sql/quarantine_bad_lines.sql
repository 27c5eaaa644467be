WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT line_id, log_date, line_text, reasons FROM checked_lines WHERE status = 'bad'
