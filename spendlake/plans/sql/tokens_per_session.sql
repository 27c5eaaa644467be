WITH $selected
SELECT session_id,
       count(*) AS requests,
       CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens,
       CAST(sum(completion_tokens) AS BIGINT) AS completion_tokens,
       100 * sum(prompt_tokens) / nullif(sum(prompt_tokens + completion_tokens), 0) AS prompt_pct
FROM selected
GROUP BY session_id
