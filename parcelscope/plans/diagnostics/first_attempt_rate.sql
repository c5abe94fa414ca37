SELECT count(*) AS total_deliveries, count(*) FILTER (is_delivered) AS delivered,
    percent(delivered, total_deliveries) AS first_attempt_pct
FROM outcomes
