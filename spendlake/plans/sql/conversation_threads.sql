WITH RECURSIVE asked AS (
    SELECT record_id,
           coalesce(user_name, '') AS asker,
           list_filter(proxy_server_request.messages, lambda m: m.role = 'user') AS questions,
           row_number() OVER (ORDER BY start_time NULLS LAST, record_id) AS place
    FROM spend_records
),
parents AS (
    SELECT child.record_id, arg_max(parent.record_id, parent.place) AS parent_id
    FROM asked AS child
    LEFT JOIN asked AS parent
        ON parent.asker = child.asker AND parent.place < child.place
        AND parent.questions[-1].content = child.questions[-2].content
    GROUP BY child.record_id
),
placed AS (
    SELECT record_id, parent_id, record_id AS root_id, CAST(0 AS BIGINT) AS depth
    FROM parents
    WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.record_id, parents.parent_id, root_id, depth + 1
    FROM parents JOIN placed ON parents.parent_id = placed.record_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_records FROM placed
