view_rows AS (
    SELECT view_id, interactions.*,
           coalesce(len(sources), 0) = 0 OR coalesce(list_contains(sources, source_app), false)
               AS is_selected
    FROM dashboard_views
    JOIN interactions ON log_date BETWEEN start_date AND coalesce(end_date, start_date)
)
