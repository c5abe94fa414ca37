SELECT region, count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures,
    percent(failures, total_deliveries) AS failure_rate_pct
FROM outcomes
GROUP BY region
