WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT log_date, session_id,
       count(*) AS requests,
       count(*) AS min_turns,
       count(*) AS max_turns,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM valid_records
GROUP BY ALL
