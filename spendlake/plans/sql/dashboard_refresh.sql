WITH in_range AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS turns
    FROM interactions
    WHERE log_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
),
shown AS (FROM in_range WHERE source_app IN ('Claude-Code', 'curl', 'python-script', 'unknown')),
sessions AS (SELECT DISTINCT session_id, turns FROM shown),
figures (panel, label, amount) AS (
    SELECT 'kpi', 'requests', count(*) FROM shown
    UNION ALL SELECT 'kpi', 'sessions', count(*) FROM sessions
    UNION ALL SELECT 'kpi', 'cost_usd', coalesce(sum(cost_usd), 0) FROM shown
    UNION ALL SELECT 'kpi', 'total_tokens', coalesce(sum(total_tokens), 0) FROM shown
    UNION ALL SELECT 'kpi', 'avg_turns', avg(turns) FROM sessions
    UNION ALL SELECT 'kpi', 'cache_hit_pct', 100 * avg(CAST(cache_hit AS INT)) FROM shown
    UNION ALL SELECT 'model', model, count(*) FROM shown GROUP BY model
    UNION ALL SELECT 'daily_cost', CAST(request_date AS VARCHAR), coalesce(sum(cost_usd), 0)
              FROM shown WHERE request_date IS NOT NULL GROUP BY request_date
    UNION ALL SELECT 'tokens', 'prompt', coalesce(sum(prompt_tokens), 0) FROM shown
    UNION ALL SELECT 'tokens', 'completion', coalesce(sum(completion_tokens), 0) FROM shown
    UNION ALL SELECT 'source', source_app, count(*) FROM in_range GROUP BY source_app
    UNION ALL SELECT 'turns', CAST(turns AS VARCHAR), count(*) FROM sessions GROUP BY turns
    UNION ALL (SELECT 'top_users', user_name, coalesce(sum(cost_usd), 0) AS cost
               FROM shown GROUP BY user_name ORDER BY round(cost, 9) DESC, user_name LIMIT 8)
)
SELECT panel, label, CAST(amount AS DOUBLE) AS amount FROM figures WHERE EXISTS (FROM in_range)
