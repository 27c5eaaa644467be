WITH steps AS (
    SELECT session_id,
           lag(model) OVER (PARTITION BY session_id ORDER BY start_time, request_id, model)
               AS from_model,
           model AS to_model
    FROM interactions
    WHERE session_id <> '' AND start_time IS NOT NULL
)
SELECT from_model,
       to_model,
       count(*) AS switches,
       count(DISTINCT session_id) AS sessions,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY from_model) AS share_pct
FROM steps
WHERE from_model <> to_model
GROUP BY from_model, to_model
