WITH lines AS (FROM spend_log_lines),
$checked_lines,
named AS (
    SELECT log_date, unnest(string_split(reasons, ',')) AS reason
    FROM checked_lines
    WHERE status = 'bad'
)
SELECT reason,
       count(*) AS line_count,
       min(log_date) AS first_log_date,
       max(log_date) AS last_log_date
FROM named
GROUP BY reason
