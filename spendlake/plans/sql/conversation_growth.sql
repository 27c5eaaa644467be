WITH counted AS (
    SELECT record_id, start_time,
           coalesce(session_id, '') AS session_id,
           coalesce(len(proxy_server_request.messages), 0) AS message_count,
           coalesce(len(list_filter(proxy_server_request.messages, lambda m: m.role = 'user')), 0)
               AS user_message_count
    FROM spend_records
)
SELECT record_id,
       session_id,
       row_number() OVER in_order AS turn_number,
       count(*) OVER (PARTITION BY session_id) AS turns,
       message_count,
       user_message_count,
       message_count - lag(message_count) OVER in_order AS added_messages
FROM counted
WINDOW in_order AS (PARTITION BY session_id ORDER BY start_time NULLS LAST, record_id)
