WITH listed AS (
    SELECT nullif(user_name, '') AS person,
           coalesce(IF(isnan(spend), 0, spend), 0) AS cost,
           list_distinct(list_filter(request_tags, lambda tag: tag <> '')) AS given,
           IF(len(given) > 0, given, ['']) AS tags
    FROM spend_records
)
SELECT tag_name,
       count(*) AS requests,
       count(DISTINCT person) AS users,
       sum(cost) AS cost_usd,
       sum(cost / len(tags)) AS split_cost_usd
FROM (SELECT *, unnest(tags) AS tag_name FROM listed)
GROUP BY tag_name
