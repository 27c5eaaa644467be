WITH $selected,
totals AS (
    SELECT CAST(date_trunc('month', request_date) AS DATE) AS month_start,
           user_name,
           coalesce(sum(cost_usd), 0) AS total_cost,
           count(*) AS requests
    FROM selected
    WHERE request_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY month_start ORDER BY round(total_cost, 9) DESC, user_name)
           AS position
FROM totals
QUALIFY position <= 8
