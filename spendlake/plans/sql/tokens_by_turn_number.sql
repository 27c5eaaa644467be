WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY session_id
        ORDER BY start_time NULLS LAST, request_id, prompt_tokens, completion_tokens,
                 coalesce(cost_usd, 0)) AS turn
    FROM interactions
    WHERE session_id <> ''
)
SELECT CAST(2 ** floor(log2(turn)) AS BIGINT) AS turn_band,
       count(*) AS requests,
       count(DISTINCT session_id) AS sessions,
       avg(prompt_tokens) AS avg_prompt_tokens,
       avg(completion_tokens) AS avg_completion_tokens,
       avg(coalesce(cost_usd, 0)) AS avg_cost_usd
FROM numbered
GROUP BY turn_band
