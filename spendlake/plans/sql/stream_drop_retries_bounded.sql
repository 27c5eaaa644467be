WITH deliveries AS (
    SELECT request_id, log_date, session_id, start_time, total_tokens, cost_usd FROM interactions
)
SELECT * FROM (SELECT DISTINCT * FROM deliveries WHERE request_id <> '')
QUALIFY log_date - 1 IS DISTINCT FROM lag(log_date) OVER (
    PARTITION BY request_id, session_id, start_time, total_tokens, cost_usd ORDER BY log_date
)
UNION ALL
SELECT * FROM deliveries WHERE request_id = ''
