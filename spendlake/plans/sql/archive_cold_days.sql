WITH $history
SELECT IF(log_date < DATE '2025-03-01', 'cool', 'hot') AS tier,
       IF(tier = 'cool', CAST(date_trunc('month', log_date) AS DATE), log_date) AS period_start,
       count(DISTINCT log_date) AS day_count,
       count(*) AS row_count,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM history
GROUP BY ALL
