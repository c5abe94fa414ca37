WITH counted AS (
    SELECT ship_date, region, count(*) AS total_deliveries,
        count(*) FILTER (is_delivered) AS delivered, count(*) FILTER (is_otif) AS otif,
        count(*) FILTER (is_failed) AS failures
    FROM scan_outcomes
    WHERE is_first
    GROUP BY ship_date, region
)
SELECT ship_date, region, total_deliveries,
    percent(delivered, total_deliveries) AS first_attempt_pct,
    percent(otif, total_deliveries) AS otif_pct,
    percent(failures, total_deliveries) AS failure_rate_pct
FROM counted
