WITH weeks AS (
    SELECT count(*) AS size, min(ship_date) AS first_day, max(ship_date) AS last_day,
        sum(size * size) OVER () / sum(size) OVER () AS usual
    FROM deliveries
    WHERE ship_date IS NOT NULL
    GROUP BY floor((ship_date - DATE '1970-01-01') / 7)
), seen AS (
    SELECT count(*) AS size, any_value(covered) AS days, (100 * sum(cost))::HUGEINT AS cents,
        (2 * 365 * size + days) // nullif(2 * days, 0) AS volume,
        ((2 * cents * volume + size) // nullif(2 * size, 0))::DECIMAL(20, 0) * 0.01 AS yearly_cost
    FROM priced_outcomes,
        (SELECT max(last_day) - min(first_day) + 1 AS covered FROM weeks WHERE 10 * size >= usual)
), valued AS (
    SELECT scenario, volume AS annual_deliveries, yearly_cost::DECIMAL(22, 2) AS failure_cost,
        failure_cost * adoption * effectiveness AS gain,
        annual_deliveries * adoption * unit_cost AS outlay
    FROM (SELECT *, unnest((SELECT list(scenarios) FROM scenarios), recursive := true) FROM seen)
)
SELECT * EXCLUDE (gain, outlay), gain::DECIMAL(22, 2) AS benefit, outlay::DECIMAL(22, 2) AS spend,
    (gain - outlay)::DECIMAL(22, 2) AS net_value, gain / nullif(outlay, 0) AS benefit_cost_ratio
FROM valued
