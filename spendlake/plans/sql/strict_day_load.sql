WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT log_date,
       IF(bool_or(status = 'bad'), 'failed', 'loaded') AS status,
       count(*) AS raw_lines,
       count(*) FILTER (status = 'bad') AS bad_lines,
       min(line_id) FILTER (status = 'bad') AS first_bad_line_id,
       IF(bad_lines > 0, 0, count(*) FILTER (status = 'valid')) AS clean_rows
FROM checked_lines
GROUP BY log_date
