SELECT source_app,
       count(*) AS requests,
       row_number() OVER (ORDER BY count(*) DESC, source_app) AS position
FROM interactions
GROUP BY source_app
