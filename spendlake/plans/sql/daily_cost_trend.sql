WITH dated AS (FROM interactions WHERE request_date IS NOT NULL),
grid AS (
    SELECT source_app, CAST(unnest((
        SELECT generate_series(min(request_date), max(request_date), INTERVAL 1 DAY) FROM dated
    )) AS DATE) AS request_date
    FROM (SELECT DISTINCT source_app FROM dated)
),
daily AS (
    SELECT source_app, request_date, coalesce(sum(cost_usd), 0) AS cost_usd
    FROM grid LEFT JOIN dated USING (source_app, request_date)
    GROUP BY ALL
)
SELECT *,
       avg(cost_usd) OVER (PARTITION BY source_app ORDER BY request_date ROWS 6 PRECEDING)
           AS avg_7d,
       sum(cost_usd) OVER (
           PARTITION BY source_app, date_trunc('month', request_date) ORDER BY request_date)
           AS month_to_date,
       lag(cost_usd, 7) OVER (PARTITION BY source_app ORDER BY request_date) AS week_before
FROM daily
