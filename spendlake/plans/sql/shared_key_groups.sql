WITH RECURSIVE used AS (
    SELECT user_name, nullif(metadata.user_api_key_alias, '') AS key_alias, spend
    FROM spend_records
    WHERE user_name <> ''
),
holders AS (SELECT DISTINCT user_name, key_alias FROM used),
reached (user_name, other) AS (
    SELECT user_name, user_name FROM holders
    UNION
    SELECT reached.user_name, far.user_name
    FROM reached
    JOIN holders AS near ON near.user_name = reached.other
    JOIN holders AS far ON far.key_alias = near.key_alias
),
members AS (SELECT user_name, min(other) AS group_name FROM reached GROUP BY ALL),
teams AS (
    SELECT group_name,
           count(DISTINCT user_name) AS group_users,
           count(DISTINCT key_alias) AS group_keys,
           coalesce(sum(IF(isnan(spend), 0, spend)), 0) AS group_cost_usd
    FROM used JOIN members USING (user_name)
    GROUP BY group_name
)
SELECT user_name, teams.* FROM members JOIN teams USING (group_name)
