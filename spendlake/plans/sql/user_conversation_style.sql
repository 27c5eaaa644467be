WITH $selected,
$session_turns
SELECT user_name,
       count(*) FILTER (turns = 1) AS single_sessions,
       count(*) FILTER (turns BETWEEN 2 AND 5) AS short_sessions,
       count(*) FILTER (turns > 5) AS long_sessions,
       CASE
           WHEN single_sessions * 2 > count(*) THEN 'single'
           WHEN short_sessions * 2 > count(*) THEN 'short'
           WHEN long_sessions * 2 > count(*) THEN 'long'
           ELSE 'varies'
       END AS usual_style
FROM (SELECT DISTINCT user_name, session_id FROM selected WHERE session_id <> '')
JOIN session_turns USING (session_id)
GROUP BY user_name
