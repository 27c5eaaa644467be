WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT log_date, start_text, session_id, user_name, model_full,
       prompt_tokens, completion_tokens, cost_usd,
       count(*) OVER (PARTITION BY log_date, session_id) AS turns,
       coalesce(array_to_string(tags, ', '), '') AS tags_text
FROM valid_records
