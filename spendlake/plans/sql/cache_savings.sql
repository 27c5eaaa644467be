WITH priced AS (
    SELECT *,
           IF(cost_usd IS NULL, 0, prompt_tokens + completion_tokens) AS tokens,
           coalesce(cost_usd, 0) AS cost
    FROM interactions
)
SELECT model,
       count(*) AS requests,
       count(*) FILTER (cache_hit) AS cache_hits,
       sum(IF(cache_hit, tokens, 0)) * sum(IF(cache_hit, 0, cost))
           / nullif(sum(IF(cache_hit, 0, tokens)), 0) - sum(IF(cache_hit, cost, 0)) AS saved_usd,
       avg(duration_s) FILTER (cache_hit AND duration_s >= 0) AS hit_seconds,
       avg(duration_s) FILTER (NOT cache_hit AND duration_s >= 0) AS miss_seconds
FROM priced
GROUP BY model
