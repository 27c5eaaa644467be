WITH lines AS (FROM spend_log_lines ANTI JOIN interactions USING (log_date)),
$checked_lines,
store AS (
    SELECT log_date, 'present' AS origin, cost_usd FROM interactions
    UNION ALL
    SELECT log_date, 'backfilled', cost_usd FROM valid_records
),
calendar AS (
    SELECT CAST(midnight AS DATE) AS log_date
    FROM generate_series(DATE '2025-01-01', DATE '2025-04-21', INTERVAL 1 DAY) AS _ (midnight)
)
SELECT log_date,
       coalesce(origin, 'missing') AS status,
       count(origin) AS clean_rows,
       coalesce(sum(cost_usd), 0) AS cost_usd
FROM calendar LEFT JOIN store USING (log_date)
GROUP BY ALL
