WITH $view_rows,
view_sessions AS (
    SELECT view_id, count(*) AS turns
    FROM view_rows
    GROUP BY view_id, session_id
    HAVING bool_or(is_selected)
),
mean_turns AS (SELECT view_id, avg(turns) AS avg_turns FROM view_sessions GROUP BY ALL)
SELECT view_id,
       count(session_id) AS requests,
       count(DISTINCT session_id) AS sessions,
       coalesce(sum(cost_usd), 0) AS cost_usd,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
       100 * avg(CAST(cache_hit AS INT)) AS cache_hit_pct,
       any_value(avg_turns) AS avg_turns
FROM dashboard_views
LEFT JOIN (FROM view_rows WHERE is_selected) USING (view_id)
LEFT JOIN mean_turns USING (view_id)
GROUP BY view_id
