WITH lines AS (FROM spend_log_lines),
$checked_lines,
store AS (FROM interactions ANTI JOIN lines USING (log_date) UNION ALL BY NAME FROM valid_records)
SELECT request_date, source_app, model,
       count(*) AS requests,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM store
WHERE request_date IS NOT NULL
GROUP BY ALL
