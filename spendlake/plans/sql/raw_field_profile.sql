WITH objects AS (
    SELECT log_date, CAST(line_text AS JSON) AS doc
    FROM spend_log_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
)
SELECT field.key AS field_name,
       CASE
           WHEN field.type = 'VARCHAR' THEN 'string'
           WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(field.type)
       END AS json_type,
       count(*) AS line_count,
       100 * count(*) / (SELECT count(*) FROM objects) AS share_pct,
       min(log_date) AS first_log_date,
       max(log_date) AS last_log_date
FROM objects, LATERAL json_each(doc) AS field
GROUP BY 1, 2
