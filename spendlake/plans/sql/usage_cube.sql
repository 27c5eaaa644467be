WITH monthly AS (
    SELECT * RENAME (source_app AS app, model AS name), strftime(log_date, '%Y-%m') AS period
    FROM interactions
)
SELECT CAST(grouping(period, app, name) AS BIGINT) AS rolled_up,
       coalesce(period, 'ALL') AS log_month,
       coalesce(app, 'ALL') AS source_app,
       coalesce(name, 'ALL') AS model,
       count(*) AS requests,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_name) AS users,
       CAST(sum(total_tokens) AS BIGINT) AS total_tokens,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM monthly
GROUP BY CUBE (period, app, name)
HAVING count(*) > 0
