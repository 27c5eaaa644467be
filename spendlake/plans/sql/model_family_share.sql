WITH $selected,
families AS (SELECT lower(split_part(model, '-', 1)) AS name FROM selected),
leader AS (SELECT name FROM families GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
SELECT IF(name = (FROM leader), name, 'Others') AS family,
       count(*) AS requests,
       100 * count(*) / (SELECT count(*) FROM selected) AS share_pct
FROM families
GROUP BY family
