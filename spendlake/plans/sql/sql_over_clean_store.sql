SELECT CAST(date_trunc('month', log_date) AS DATE) AS month_start,
       regexp_extract(model_full, '^([^/]*)/', 1) AS provider,
       count(*) AS requests,
       count(DISTINCT user_name) AS users,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM interactions
GROUP BY ALL
