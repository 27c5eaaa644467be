coalesce(list_filter(list_transform(tags, lambda tag: CASE
    WHEN contains(tag, 'Claude-Code') THEN 'Claude-Code'
    WHEN contains(tag, 'curl') THEN 'curl'
    WHEN contains(lower(tag), 'python') THEN 'python-script'
    WHEN contains(lower(tag), 'safemind') THEN 'SafeMind'
END), lambda source: source IS NOT NULL)[1], 'unknown')
