WITH in_range AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS turns
    FROM interactions
    WHERE log_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
), selected AS (
    FROM in_range
    WHERE source_app IN ('Claude-Code', 'curl', 'python-script', 'unknown')
      AND model IN ('orvane-medium-3', 'orvane-medium-4')
      AND turns BETWEEN 2 AND 50
), figures (panel, label, amount) AS (
    SELECT 'model', model, count(*) FROM selected GROUP BY model
    UNION ALL
    SELECT 'daily_cost', CAST(request_date AS VARCHAR), coalesce(sum(cost_usd), 0)
    FROM selected WHERE request_date IS NOT NULL GROUP BY request_date
    UNION ALL
    SELECT 'turns', CAST(turns AS VARCHAR), count(DISTINCT session_id) FROM selected GROUP BY turns
    UNION ALL
    SELECT 'session_input', session_id, sum(prompt_tokens) FROM selected GROUP BY session_id
    UNION ALL
    SELECT 'session_output', session_id, sum(completion_tokens) FROM selected GROUP BY session_id
    UNION ALL
    SELECT 'source', source_app, count(*) FROM in_range GROUP BY source_app
    UNION ALL
    SELECT 'caption', '2025-03-01 to 2025-03-31: Claude-Code, curl, python-script, unknown', count(*)
    FROM selected
)
SELECT panel, label, CAST(amount AS DOUBLE) AS amount FROM figures WHERE EXISTS (FROM in_range)
