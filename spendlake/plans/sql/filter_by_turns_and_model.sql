WITH $selected,
$session_turns
SELECT request_date, user_name, model, total_tokens, cost_usd, turns, session_id
FROM selected JOIN session_turns USING (session_id)
WHERE turns BETWEEN 2 AND 5 AND model IN ('orvane-large-3', 'orvane-medium-3')
