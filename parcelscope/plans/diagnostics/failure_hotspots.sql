SELECT row_number() OVER (ORDER BY failure_rate_pct DESC, region, carrier)::INTEGER AS rank, *
FROM (SELECT *, percent(failures, total_deliveries) AS failure_rate_pct FROM pair_counts)
WHERE total_deliveries >= 15
QUALIFY rank <= 8
