WITH costs AS (
    SELECT region, carrier, failure_reason_code, count(*) AS failures,
        sum(cost)::DECIMAL(22, 2) AS failure_cost
    FROM priced_outcomes
    WHERE is_failed
    GROUP BY ALL
)
SELECT (row_number() OVER dearest)::INTEGER AS rank, *,
    sum(failure_cost) OVER dearest / nullif(sum(failure_cost) OVER (), 0) AS cumulative_share
FROM costs
WINDOW dearest AS (ORDER BY failure_cost DESC, region, carrier, failure_reason_code)
