session_turns AS (SELECT session_id, count(*) AS turns FROM interactions GROUP BY ALL)
