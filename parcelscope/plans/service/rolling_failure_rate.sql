SELECT region, carrier, ship_date, count(*) AS day_deliveries,
    (sum(count(*)) OVER four_weeks)::BIGINT AS window_deliveries,
    (sum(sum(is_failed::INTEGER)) OVER four_weeks)::BIGINT AS window_failures,
    if(window_deliveries >= 15, percent(window_failures, window_deliveries), NULL)
        AS failure_rate_pct
FROM outcomes
WHERE ship_date IS NOT NULL
GROUP BY region, carrier, ship_date
WINDOW four_weeks AS (
    PARTITION BY region, carrier ORDER BY ship_date RANGE INTERVAL 27 DAYS PRECEDING
)
