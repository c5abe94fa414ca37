WITH compared AS (
    SELECT *,
        first({'carrier': carrier, 'size': total_deliveries, 'failures': failures}) OVER (
            PARTITION BY region ORDER BY failures / total_deliveries, total_deliveries DESC, carrier
        ) AS best
    FROM pair_counts
    WHERE region IS NOT NULL AND carrier IS NOT NULL AND total_deliveries >= 15
)
SELECT * EXCLUDE (best), best.carrier AS best_carrier, best.failures / best.size AS best_rate,
    (200 * (failures * best.size - total_deliveries * best.failures) + best.size)
        // (2 * best.size) / 100 AS avoidable_failures
FROM compared
