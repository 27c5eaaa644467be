WITH $selected,
$session_turns,
chosen AS (
    SELECT 'default' AS selection, * FROM selected UNION ALL SELECT 'all', * FROM interactions
),
mean_turns AS (
    SELECT selection, avg(turns) AS avg_turns
    FROM (SELECT DISTINCT selection, session_id FROM chosen) JOIN session_turns USING (session_id)
    GROUP BY ALL
)
SELECT selection,
       count(session_id) AS requests,
       count(DISTINCT session_id) AS sessions,
       coalesce(sum(cost_usd), 0) AS cost_usd,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
       any_value(avg_turns) AS avg_turns,
       100 * avg(CAST(cache_hit AS INT)) AS cache_hit_pct,
       coalesce(sum(cost_usd) / count(DISTINCT session_id), 0) AS cost_per_session
FROM (VALUES ('default'), ('all')) AS selections (selection)
LEFT JOIN chosen USING (selection)
LEFT JOIN mean_turns USING (selection)
GROUP BY selection
