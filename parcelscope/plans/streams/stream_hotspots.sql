WITH rated AS (
    SELECT region, carrier, count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures,
        percent(failures, total_deliveries) AS failure_rate_pct
    FROM scan_outcomes
    WHERE is_newest
    GROUP BY region, carrier
)
SELECT row_number() OVER (ORDER BY failure_rate_pct DESC, region, carrier)::INTEGER AS rank, *
FROM rated
WHERE total_deliveries >= 15
QUALIFY rank <= 8
