WITH ranked AS (
    SELECT user_name,
           coalesce(sum(cost_usd), 0) AS total_cost,
           row_number() OVER (ORDER BY round(total_cost, 9) DESC, user_name) AS position,
           100 * total_cost / (SELECT nullif(sum(cost_usd), 0) FROM interactions) AS share_pct
    FROM interactions
    GROUP BY user_name
)
SELECT *, sum(share_pct) OVER (ORDER BY position) AS cumulative_pct FROM ranked
