WITH seen AS (
    SELECT region, grouping(region) = 1 AS is_network, count(*) AS size,
        (100 * sum(cost))::HUGEINT AS cents
    FROM priced_outcomes
    GROUP BY ROLLUP (region)
), entries AS (
    SELECT market, coalesce(parcels_per_year, 0) AS parcels,
        (2 * cents * parcels + size) // nullif(2 * size, 0) AS yearly_cents
    FROM market_volumes
    JOIN seen ON seen.is_network OR seen.region = market_volumes.region
    QUALIFY row_number() OVER (PARTITION BY entry_no ORDER BY is_network) = 1
), markets AS (
    SELECT market, sum(parcels)::BIGINT AS annual_deliveries,
        (sum(yearly_cents)::DECIMAL(20, 0) * 0.01)::DECIMAL(22, 2) AS failure_cost
    FROM entries
    GROUP BY market
), valued AS (
    SELECT market, scenario, annual_deliveries, failure_cost,
        failure_cost * adoption * effectiveness AS gain,
        annual_deliveries * adoption * unit_cost AS outlay
    FROM markets, scenarios
)
SELECT * EXCLUDE (gain, outlay), gain::DECIMAL(22, 2) AS benefit, outlay::DECIMAL(22, 2) AS spend,
    (gain - outlay)::DECIMAL(22, 2) AS net_value, gain / nullif(outlay, 0) AS benefit_cost_ratio
FROM valued
