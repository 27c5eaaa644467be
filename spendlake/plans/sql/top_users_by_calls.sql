WITH $selected
SELECT user_name,
       count(*) AS requests,
       coalesce(sum(cost_usd), 0) AS total_cost,
       row_number() OVER (ORDER BY count(*) DESC, user_name) AS position
FROM selected
GROUP BY user_name
QUALIFY position <= 8
