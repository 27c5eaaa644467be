WITH worded AS (
    SELECT *, list_distinct(list_transform(
        regexp_extract_all(
            list_filter(proxy_server_request.messages, lambda m: m.role = 'user')[-1].content,
            '[\p{L}\p{Nd}]+'),
        lambda word: lower(word))) AS words
    FROM spend_records
),
used AS (
    FROM worded
    WHERE start_time IS NOT NULL AND session_id <> '' AND len(words) > 0
    QUALIFY coalesce(request_id, '') = ''
        OR record_id = max(record_id) OVER (PARTITION BY request_id)
),
paired AS (
    SELECT *, lag(words) OVER (PARTITION BY session_id ORDER BY start_time, record_id) AS earlier
    FROM used
),
numbered AS (
    SELECT *, count(*) FILTER (
            earlier IS NULL
            OR 2 * len(list_intersect(words, earlier)) < len(list_distinct(words || earlier))
        ) OVER (PARTITION BY session_id ORDER BY start_time, record_id) AS run
    FROM paired
)
SELECT first(record_id ORDER BY start_time, record_id) AS first_record_id,
       session_id,
       last(record_id ORDER BY start_time, record_id) AS last_record_id,
       count(*) AS attempts,
       coalesce(sum(IF(isnan(spend), 0, spend)), 0) AS cost_usd
FROM numbered
GROUP BY session_id, run
HAVING count(*) >= 2
