SELECT session_id,
       count(*) AS turns,
       first(user_message_count
             ORDER BY log_date, start_time NULLS LAST, request_id, user_message_count)
           AS first_user_messages,
       max(user_message_count) AS max_user_messages,
       turns - first_user_messages AS first_gap,
       turns - max_user_messages AS max_gap
FROM interactions
GROUP BY session_id
