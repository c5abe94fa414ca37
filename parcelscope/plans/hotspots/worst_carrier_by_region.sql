WITH rated AS (
    SELECT *, percent(failures, total_deliveries) AS failure_rate_pct,
        sum(failures) OVER (PARTITION BY region) AS region_failures,
        sum(total_deliveries) OVER (PARTITION BY region) AS region_rows
    FROM pair_counts
)
SELECT
    row_number() OVER (PARTITION BY region ORDER BY failure_rate_pct DESC, carrier)::INTEGER
        AS rank,
    * EXCLUDE (region_failures, region_rows),
    percent(region_failures, region_rows) AS region_failure_pct
FROM rated
WHERE total_deliveries >= 15
QUALIFY rank <= 3
