SELECT model,
       cache_hit,
       count(*) AS requests,
       quantile_cont(duration_s, 0.5) AS p50_s,
       quantile_cont(duration_s, 0.95) AS p95_s,
       quantile_cont(duration_s, 0.99) AS p99_s,
       max(duration_s) AS max_s
FROM interactions
WHERE duration_s >= 0
GROUP BY ALL
