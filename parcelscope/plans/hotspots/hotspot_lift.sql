SELECT *, percent(failures, total_deliveries) AS failure_rate_pct,
    failures / total_deliveries / nullif((SELECT avg(is_failed::INTEGER) FROM outcomes), 0) AS lift
FROM pair_counts
