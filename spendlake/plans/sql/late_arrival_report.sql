WITH arrivals AS (
    SELECT request_date,
           log_date - request_date AS lag_days,
           count(*) AS requests,
           coalesce(sum(cost_usd), 0) AS cost_usd
    FROM interactions
    WHERE request_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       100 * sum(requests) OVER (PARTITION BY request_date ORDER BY lag_days)
           / sum(requests) OVER (PARTITION BY request_date) AS complete_pct
FROM arrivals
