WITH $selected
SELECT model,
       count(*) AS requests,
       100 * count(*) / (SELECT count(*) FROM selected) AS share_pct,
       row_number() OVER (ORDER BY count(*) DESC, model) AS position
FROM selected
GROUP BY model
