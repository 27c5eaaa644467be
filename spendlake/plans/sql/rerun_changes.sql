WITH lines AS (
    SELECT * REPLACE (NULL AS run_id) FROM spend_log_lines UNION ALL FROM rerun_log_lines
),
$checked_lines,
standing AS (
    SELECT run_id, log_date, request_id, cost_usd, total_tokens
    FROM valid_records
    WHERE request_id <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY run_id, log_date, request_id)
),
earlier AS (
    SELECT files.run_id, log_date, request_id, cost_usd AS old_cost, total_tokens AS old_tokens
    FROM standing
    JOIN (SELECT DISTINCT run_id, log_date FROM rerun_log_lines) AS files USING (log_date)
    WHERE standing.run_id IS NULL
),
later AS (
    SELECT run_id, log_date, request_id, cost_usd AS new_cost, total_tokens AS new_tokens
    FROM standing
    WHERE run_id IS NOT NULL
)
SELECT run_id, log_date, request_id,
       CASE
           WHEN old_tokens IS NULL THEN 'added'
           WHEN new_tokens IS NULL THEN 'removed'
           ELSE 'changed'
       END AS change_type,
       old_cost, old_tokens, new_cost, new_tokens
FROM earlier FULL JOIN later USING (run_id, log_date, request_id)
WHERE old_cost IS DISTINCT FROM new_cost OR old_tokens IS DISTINCT FROM new_tokens
