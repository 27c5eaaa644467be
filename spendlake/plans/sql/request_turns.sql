WITH $session_turns
SELECT request_date, user_name, model, total_tokens, cost_usd, turns, session_id
FROM interactions JOIN session_turns USING (session_id)
