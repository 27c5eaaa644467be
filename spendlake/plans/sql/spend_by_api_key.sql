WITH counted AS (
    SELECT coalesce(nullif(metadata.user_api_key_alias, ''), 'unknown') AS key_alias,
           coalesce(nullif(user_name, ''), 'unknown') AS person,
           total_tokens,
           spend
    FROM spend_records
    QUALIFY coalesce(request_id, '') = ''
        OR record_id = max(record_id) OVER (PARTITION BY request_id)
)
SELECT key_alias,
       count(*) AS requests,
       count(DISTINCT person) AS users,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
       coalesce(sum(IF(isnan(spend), 0, spend)), 0) AS cost_usd,
       first(person ORDER BY uses DESC, person) AS main_user
FROM (SELECT *, count(*) OVER (PARTITION BY key_alias, person) AS uses FROM counted)
GROUP BY key_alias
