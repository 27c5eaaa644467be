WITH daily AS (
    SELECT user_name, request_date, coalesce(sum(cost_usd), 0) AS cost_usd
    FROM interactions
    GROUP BY ALL
)
SELECT today.user_name,
       today.request_date,
       today.cost_usd,
       count(*) AS baseline_days,
       avg(earlier.cost_usd) AS baseline_mean,
       avg(earlier.cost_usd) + 3 * stddev_samp(earlier.cost_usd) + 0.01 AS threshold_usd
FROM daily AS today
JOIN daily AS earlier
    ON earlier.user_name = today.user_name
    AND today.request_date - earlier.request_date BETWEEN 1 AND 28
GROUP BY today.user_name, today.request_date, today.cost_usd
HAVING baseline_days >= 5 AND round(today.cost_usd, 9) > round(threshold_usd, 9)
