WITH $selected,
$session_turns
SELECT turns, count(*) AS sessions
FROM session_turns SEMI JOIN selected USING (session_id)
GROUP BY turns
