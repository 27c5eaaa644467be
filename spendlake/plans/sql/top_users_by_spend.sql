WITH $selected
SELECT user_name,
       coalesce(sum(cost_usd), 0) AS total_cost,
       count(*) AS requests,
       row_number() OVER (ORDER BY round(total_cost, 9) DESC, user_name) AS position
FROM selected
GROUP BY user_name
QUALIFY position <= 8
