WITH pauses AS (
    SELECT *, start_time > lag(start_time) OVER (
        PARTITION BY user_name, source_app ORDER BY start_time) + INTERVAL 30 MINUTE AS paused
    FROM interactions
    WHERE session_id = '' AND start_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (
        PARTITION BY user_name, source_app ORDER BY start_time) AS number
    FROM pauses
)
SELECT user_name,
       source_app,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       count(*) AS turns,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM numbered
GROUP BY user_name, source_app, number
