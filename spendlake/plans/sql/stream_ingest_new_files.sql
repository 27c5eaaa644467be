WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT log_date, request_id, session_id, user_name, model_full, cost_usd, total_tokens, start_time
FROM valid_records
