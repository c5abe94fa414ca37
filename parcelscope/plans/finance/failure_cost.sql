SELECT region, carrier, count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures,
    count(*) FILTER (is_failed AND cost_per_failure IS NULL) AS unpriced_failures,
    sum(cost)::DECIMAL(22, 2) AS failure_cost
FROM priced_outcomes
GROUP BY region, carrier
