WITH reruns AS (SELECT log_date, max(run_id) AS run_id FROM rerun_log_lines GROUP BY ALL),
lines AS (
    FROM spend_log_lines ANTI JOIN reruns USING (log_date)
    UNION ALL
    FROM rerun_log_lines SEMI JOIN reruns USING (log_date, run_id)
),
$checked_lines
SELECT log_date,
       reruns.run_id AS rerun_id,
       raw_lines,
       count(line_id) AS clean_rows,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM (SELECT log_date, count(*) AS raw_lines FROM lines GROUP BY ALL)
LEFT JOIN reruns USING (log_date)
LEFT JOIN valid_records USING (log_date)
GROUP BY ALL
