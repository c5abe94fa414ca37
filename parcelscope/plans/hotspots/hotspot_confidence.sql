WITH wilson AS (
    SELECT *, total_deliveries::DOUBLE AS n, failures / n AS p, 1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach,
        if(p = 0, 0, (p + z * z / (2 * n) - reach) / (1 + z * z / n)) AS rate_low,
        if(p = 1, 1, (p + z * z / (2 * n) + reach) / (1 + z * z / n)) AS rate_high,
        sum(failures) OVER () / sum(total_deliveries) OVER () AS overall
    FROM pair_counts
)
SELECT region, carrier, total_deliveries, failures, rate_low, rate_high,
    CASE
        WHEN rate_low > overall THEN 'worse'
        WHEN rate_high < overall THEN 'better'
        ELSE 'unclear'
    END AS verdict
FROM wilson
