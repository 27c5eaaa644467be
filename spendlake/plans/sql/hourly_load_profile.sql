SELECT weekday_number,
       hour_of_day,
       count(start_time) AS requests,
       count(DISTINCT user_name) AS users,
       coalesce(sum(cost_usd), 0) AS cost_usd,
       avg(duration_s) FILTER (duration_s >= 0) AS avg_duration_s
FROM (SELECT range AS weekday_number, unnest(range(24)) AS hour_of_day FROM range(1, 8))
LEFT JOIN interactions ON isodow(start_time) = weekday_number AND hour(start_time) = hour_of_day
GROUP BY ALL
