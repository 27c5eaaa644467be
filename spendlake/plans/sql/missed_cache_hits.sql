WITH used AS (
    FROM spend_records
    WHERE start_time IS NOT NULL AND len(proxy_server_request.messages) > 0
    QUALIFY coalesce(request_id, '') = ''
        OR record_id = max(record_id) OVER (PARTITION BY request_id)
)
SELECT record_id,
       lag(record_id) OVER identical AS previous_record_id,
       (epoch_us(start_time) - epoch_us(lag(start_time) OVER identical)) / 1e6 AS gap_s,
       coalesce(IF(isnan(spend), 0, spend), 0) AS cost_usd
FROM used
WINDOW identical AS (
    PARTITION BY model, proxy_server_request.messages ORDER BY start_time, record_id)
QUALIFY gap_s <= 86400 AND NOT coalesce(cache_hit, false)
