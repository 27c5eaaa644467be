WITH $selected
SELECT request_date, coalesce(sum(cost_usd), 0) AS cost_usd
FROM selected
WHERE request_date IS NOT NULL
GROUP BY ALL
