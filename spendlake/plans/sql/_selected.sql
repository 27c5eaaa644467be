selected AS (
    FROM interactions WHERE source_app IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
