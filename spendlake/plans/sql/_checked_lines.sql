-- From `lines` to `checked_lines`, with status and reasons, and to `valid_records`.
documents AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN CAST(line_text AS JSON) END AS doc FROM lines
),
set_fields AS (
    SELECT *,
           map_from_entries(list_filter(
               list_transform(
                   ['request_id', 'session_id', 'user', 'model', 'spend', 'prompt_tokens',
                    'completion_tokens', 'total_tokens', 'proxy_server_request.messages'],
                   lambda name: {key: name, value: {
                       kind: json_type(doc, '$.' || name), text: doc ->> ('$.' || name)}}),
               lambda field: CASE field.value.kind
                   WHEN 'VARCHAR' THEN field.value.text <> ''
                   ELSE field.value.text NOT IN ('false', '0', '0.0', '-0.0', '[]', '{}')
               END)) AS fields
    FROM documents
),
judged_lines AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        ELSE coalesce(array_to_string(
            list_filter(['request_id', 'session_id', 'user', 'model'],
                        lambda name: fields[name].kind <> 'VARCHAR')
            || list_filter(['spend'], lambda name: CASE fields[name].kind
                   WHEN 'VARCHAR' THEN NOT regexp_full_match(
                       fields[name].text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                   ELSE fields[name].kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') END)
            || list_filter(['prompt_tokens', 'completion_tokens', 'total_tokens'], lambda name: CASE
                   WHEN fields[name] IS NULL THEN false
                   WHEN fields[name].kind = 'DOUBLE'
                       THEN abs(TRY_CAST(fields[name].text AS DOUBLE)) >= 2 ** 63
                   ELSE NOT regexp_full_match(fields[name].text, '[+-]?\d+')
                       OR TRY_CAST(fields[name].text AS BIGINT) IS NULL END)
            || list_filter(['startTime'], lambda name: json_type(doc, name) <> 'VARCHAR'
                   OR (doc ->> name) <> '' AND TRY_CAST(
                       regexp_extract(doc ->> name, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL)
            || list_filter(['messages'], lambda name:
                   fields['proxy_server_request.messages'].kind <> 'ARRAY'
                   OR len(list_filter(json_type(doc, '$.proxy_server_request.messages[*]'),
                                      lambda kind: kind <> 'OBJECT')) > 0),
            ','), '')
    END AS reasons
    FROM set_fields
),
checked_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN reasons = '' THEN 'valid'
        ELSE 'bad'
    END AS status
    FROM judged_lines
),
valid_values AS (
    SELECT *,
           list_transform(['prompt_tokens', 'completion_tokens', 'total_tokens'], lambda name:
               coalesce(CASE fields[name].kind
                   WHEN 'DOUBLE'
                       THEN TRY_CAST(trunc(TRY_CAST(fields[name].text AS DOUBLE)) AS BIGINT)
                   ELSE TRY_CAST(fields[name].text AS BIGINT) END, 0)) AS tokens,
           list_transform(
               list_transform(['startTime', 'endTime'], lambda name: regexp_extract(
                   doc ->> name,
                   '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)'
                       || '(?:Z|([+-]\d\d:\d\d))?$',
                   ['clock', 'zone'])),
               lambda part: TRY_CAST(part.clock AS TIMESTAMP)
                   - coalesce(TRY_CAST(ltrim(part.zone, '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
           ) AS times,
           list_transform(
               list_filter(json_extract(doc, '$.request_tags[*]'),
                           lambda tag: json_type(tag) = 'VARCHAR'),
               lambda tag: json_extract_string(tag, '$')) AS tags
    FROM checked_lines
    WHERE status = 'valid'
),
valid_records AS (
    SELECT line_id, run_id, tags,
           coalesce(doc ->> 'startTime', '') AS start_text,
           coalesce(fields['request_id'].text, '') AS request_id,
           log_date,
           TRY_CAST(start_text[:10] AS DATE) AS request_date,
           coalesce(fields['session_id'].text, '') AS session_id,
           coalesce(fields['user'].text, 'unknown') AS user_name,
           string_split(coalesce(fields['model'].text, 'unknown'), '/')[-1] AS model,
           coalesce(fields['model'].text, 'unknown') AS model_full,
           nullif(coalesce(TRY_CAST(fields['spend'].text AS DOUBLE), 0), 'NaN') AS cost_usd,
           tokens[1] AS prompt_tokens,
           tokens[2] AS completion_tokens,
           tokens[3] AS total_tokens,
           len(list_filter(json_extract_string(doc, '$.proxy_server_request.messages[*].role'),
                           lambda role: role = 'user')) AS user_message_count,
           $source_of_tags AS source_app,
           coalesce(lower(doc ->> 'cache_hit') = 'true', false) AS cache_hit,
           times[1] AS start_time,
           times[2] AS end_time,
           (epoch_us(times[2]) - epoch_us(times[1])) / 1e6 AS duration_s
    FROM valid_values
)
