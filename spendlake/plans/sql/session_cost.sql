WITH $selected,
$session_turns
SELECT session_id,
       coalesce(sum(cost_usd), 0) AS total_cost,
       turns,
       first(source_app ORDER BY log_date, start_time NULLS LAST, request_id, source_app)
           AS source_app
FROM selected JOIN session_turns USING (session_id)
GROUP BY session_id, turns
