WITH lines AS (FROM spend_log_lines UNION ALL FROM rerun_log_lines),
$checked_lines
SELECT runs.run_id,
       past_due,
       coalesce(requested_date, CAST(started_at AS DATE) - 1) AS log_date,
       CASE
           WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
           WHEN count(status) = 0 THEN 'skipped'
           ELSE 'loaded'
       END AS outcome,
       count(status) AS line_count,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'bad') AS bad_lines,
       count(*) FILTER (status = 'valid') AS clean_rows
FROM extract_runs AS runs
LEFT JOIN checked_lines ON checked_lines.run_id = runs.run_id AND http_status < 400
GROUP BY runs.run_id, past_due, requested_date, started_at, http_status
