WITH costs AS (
    SELECT carrier, count(*) AS total_deliveries, sum(cost)::DECIMAL(22, 2) AS failure_cost
    FROM priced_outcomes
    GROUP BY carrier
), valued AS (
    SELECT *, failure_cost * adoption * effectiveness AS gain,
        total_deliveries * adoption * unit_cost AS outlay
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM costs)
)
SELECT scenario, carrier, total_deliveries, failure_cost, gain::DECIMAL(22, 2) AS benefit,
    outlay::DECIMAL(22, 2) AS spend, (gain - outlay)::DECIMAL(22, 2) AS net_value,
    gain / nullif(outlay, 0) AS benefit_cost_ratio
FROM valued
