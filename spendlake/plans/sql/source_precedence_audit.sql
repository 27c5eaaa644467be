WITH classified AS (
    SELECT request_tags AS tags, spend, $source_of_tags AS source_app
    FROM spend_records
)
SELECT source_app,
       IF(len(list_filter(tags, lambda tag: tag ILIKE '%safemind%')) > 0, 'SafeMind', source_app)
           AS strict_source,
       count(*) AS requests,
       coalesce(sum(IF(isnan(spend), 0, spend)), 0) AS cost_usd
FROM classified
GROUP BY ALL
