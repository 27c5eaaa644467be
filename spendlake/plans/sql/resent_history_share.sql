WITH numbered AS (
    SELECT session_id, proxy_server_request.messages AS history,
           row_number() OVER (PARTITION BY session_id ORDER BY start_time NULLS LAST, record_id)
               AS turn
    FROM spend_records
    WHERE session_id <> ''
),
sent AS (
    FROM (SELECT session_id, turn, unnest(history) AS message FROM numbered)
    WHERE message IS NOT NULL
),
sized AS (
    SELECT session_id, coalesce(length(message.content), 0) AS size, EXISTS (
        FROM sent AS earlier
        WHERE earlier.session_id = sent.session_id AND earlier.turn = sent.turn - 1
          AND earlier.message.role IS NOT DISTINCT FROM sent.message.role
          AND earlier.message.content IS NOT DISTINCT FROM sent.message.content) AS resent
    FROM sent
)
SELECT session_id,
       requests,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS sent_chars,
       CAST(coalesce(sum(size) FILTER (resent), 0) AS BIGINT) AS resent_chars,
       100 * resent_chars / nullif(sent_chars, 0) AS resent_pct
FROM (SELECT session_id, count(*) AS requests FROM numbered GROUP BY ALL)
LEFT JOIN sized USING (session_id)
GROUP BY session_id, requests
