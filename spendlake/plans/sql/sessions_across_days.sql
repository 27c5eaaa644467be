SELECT session_id,
       log_date,
       count(*) AS day_turns,
       CAST(sum(count(*)) OVER so_far AS BIGINT) AS turns_so_far,
       CAST(sum(count(*)) OVER whole AS BIGINT) AS turns,
       row_number() OVER so_far AS day_number
FROM interactions
GROUP BY session_id, log_date
WINDOW whole AS (PARTITION BY session_id), so_far AS (PARTITION BY session_id ORDER BY log_date)
QUALIFY count(*) OVER whole >= 2
