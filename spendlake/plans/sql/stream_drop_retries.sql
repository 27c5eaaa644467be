SELECT DISTINCT request_id, session_id, start_time, total_tokens, cost_usd
FROM interactions
WHERE request_id <> ''
UNION ALL
SELECT request_id, session_id, start_time, total_tokens, cost_usd
FROM interactions
WHERE request_id = ''
