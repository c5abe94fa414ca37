WITH valued AS (
    SELECT pair.*, total_deliveries * adoption * unit_cost AS outlay,
        pair.failure_cost * adoption * effectiveness - outlay AS net
    FROM failure_cost pair
    JOIN scenarios ON scenario = 'moderate'
)
SELECT (row_number() OVER rollout)::INTEGER AS rank, region, carrier,
    outlay::DECIMAL(22, 2) AS spend, net::DECIMAL(22, 2) AS net_value,
    (sum(outlay) OVER rollout)::DECIMAL(22, 2) AS cumulative_spend,
    (sum(net) OVER rollout)::DECIMAL(22, 2) AS cumulative_net
FROM valued
WHERE total_deliveries >= 15 AND net > 0
WINDOW rollout AS (ORDER BY (100 * failure_cost)::BIGINT / total_deliveries DESC, region, carrier)
