WITH $history,
visits AS (
    SELECT DISTINCT user_name, request_date AS visited,
           min(request_date) OVER (PARTITION BY user_name) AS joined
    FROM history
    WHERE request_date IS NOT NULL AND user_name <> 'unknown'
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY)) AS DATE)
        AS request_date
    FROM visits
)
SELECT request_date,
       count(DISTINCT user_name) FILTER (visited = request_date) AS users_1d,
       count(DISTINCT user_name) FILTER (visited > request_date - 7) AS users_7d,
       count(DISTINCT user_name) AS users_30d,
       count(DISTINCT user_name) FILTER (joined = request_date) AS new_users
FROM calendar LEFT JOIN visits ON visited BETWEEN request_date - 29 AND request_date
GROUP BY request_date
