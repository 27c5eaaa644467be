WITH $view_rows
SELECT view_id,
       count(*) FILTER (is_selected) AS records,
       count(DISTINCT log_date) AS days_found,
       days_found = 0 AS no_data,
       start_date || ' to ' || coalesce(end_date, start_date) AS range_text,
       IF(coalesce(len(sources), 0) = 0, 'All', coalesce(array_to_string(sources, ', '), ''))
           AS sources_text
FROM dashboard_views LEFT JOIN view_rows USING (view_id)
GROUP BY view_id, start_date, end_date, sources
