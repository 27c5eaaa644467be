SELECT coalesce(session_id, '') AS session_id,
       count(*) AS turns,
       coalesce(sum(IF(isnan(spend), 0, spend)), 0) AS cost_usd,
       CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       last(string_split(coalesce(nullif(model, ''), 'unknown'), '/')[-1]
            ORDER BY start_time NULLS FIRST, record_id) AS last_model
FROM spend_records
GROUP BY 1
