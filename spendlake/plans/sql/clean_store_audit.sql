WITH judged AS (
    SELECT log_date, cost_usd, count(*) OVER (PARTITION BY log_date) AS day_rows, [
        IF(request_id = '', 'no_request_id', NULL),
        IF(session_id = '', 'no_session', NULL),
        IF(user_name = 'unknown', 'unknown_user', NULL),
        IF(model IN ('', 'unknown'), 'unknown_model', NULL),
        IF(request_date IS NULL, 'no_date', NULL),
        IF(cost_usd IS NULL, 'no_cost', NULL),
        IF(duration_s IS NULL OR duration_s < 0, 'bad_duration', NULL),
        IF(total_tokens <> prompt_tokens + completion_tokens, 'token_mismatch', NULL),
        IF(request_id <> '' AND count(*) OVER (PARTITION BY request_id) > 1, 'repeated_id', NULL)
    ] AS failed
    FROM interactions
)
SELECT log_date,
       check_name,
       count(*) AS flagged_rows,
       100 * count(*) / any_value(day_rows) AS flagged_pct,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM (SELECT *, unnest(failed) AS check_name FROM judged)
WHERE check_name IS NOT NULL
GROUP BY log_date, check_name
