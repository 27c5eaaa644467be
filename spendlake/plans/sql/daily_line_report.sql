WITH lines AS (FROM spend_log_lines),
$checked_lines
SELECT log_date,
       count(*) AS line_count,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'bad') AS bad_lines,
       count(*) FILTER (status = 'valid') AS clean_rows
FROM checked_lines
GROUP BY log_date
