WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, source,
        coalesce(string_split(text, chr(10)), [NULL]) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT row_id, doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split
    )
), boilerplate AS (
    SELECT content AS shared FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 10
)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (shared IS NULL), '')
    END AS text,
    count(shared) AS lines_removed
FROM lines LEFT JOIN boilerplate ON content = shared
GROUP BY row_id, doc_id
