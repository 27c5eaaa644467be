WITH $history,
weeks AS (
    SELECT user_name,
           CAST(date_trunc('week', request_date) AS DATE) AS active_week,
           min(active_week) OVER (PARTITION BY user_name) AS cohort_week
    FROM history
    WHERE request_date IS NOT NULL AND user_name <> 'unknown'
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_name) AS cohort_users FROM weeks GROUP BY ALL)
SELECT cohort_week,
       (active_week - cohort_week) // 7 AS weeks_later,
       count(DISTINCT user_name) AS active_users,
       cohort_users,
       100 * active_users / cohort_users AS retained_pct
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_users
