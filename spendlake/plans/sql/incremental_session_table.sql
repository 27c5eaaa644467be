SELECT session_id,
       count(*) AS turns,
       coalesce(sum(cost_usd), 0) AS cost_usd,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       min(start_time) AS first_start,
       max(end_time) AS last_end,
       max(log_date) AS last_log_date
FROM interactions
GROUP BY session_id
