WITH costs AS (
    SELECT region, count(*) AS size, sum(cost)::DECIMAL(22, 2) AS cost
    FROM priced_outcomes
    GROUP BY region
), adopted AS (
    SELECT *, unnest((SELECT list_distinct(list(adoption)) FROM scenarios)) AS adoption FROM costs
), points AS (
    SELECT *, unnest((SELECT list_distinct(list(effectiveness)) FROM scenarios)) AS effectiveness
    FROM adopted
), valued AS (
    SELECT *, cost * adoption * effectiveness AS gain,
        size * adoption * (SELECT unit_cost FROM scenarios WHERE scenario = 'moderate') AS outlay
    FROM points
)
SELECT region, adoption, effectiveness, gain::DECIMAL(22, 2) AS benefit,
    outlay::DECIMAL(22, 2) AS spend, (gain - outlay)::DECIMAL(22, 2) AS net_value,
    gain / nullif(outlay, 0) AS benefit_cost_ratio
FROM valued
