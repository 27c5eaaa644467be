WITH $selected
SELECT 'Input (prompt)' AS token_type, CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT) AS tokens
FROM selected
UNION ALL
SELECT 'Output (completion)', CAST(coalesce(sum(completion_tokens), 0) AS BIGINT)
FROM selected
