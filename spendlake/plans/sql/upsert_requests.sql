WITH lines AS (FROM spend_log_lines),
$checked_lines,
versions AS (
    SELECT request_id, log_date, total_tokens, cost_usd, false AS incoming FROM interactions
    UNION ALL
    SELECT request_id, log_date, total_tokens, cost_usd, true FROM valid_records
)
SELECT request_id, log_date, total_tokens, cost_usd,
       CASE
           WHEN request_id NOT IN (SELECT request_id FROM interactions) THEN 'inserted'
           WHEN incoming THEN 'updated'
           ELSE 'kept'
       END AS outcome
FROM versions
WHERE request_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY log_date DESC, incoming DESC, total_tokens DESC, cost_usd DESC NULLS LAST) = 1
