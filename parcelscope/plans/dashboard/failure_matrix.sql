WITH cells AS (
    SELECT region, unnest((SELECT list(DISTINCT carrier) FROM deliveries)) AS carrier
    FROM (SELECT DISTINCT region FROM deliveries)
)
SELECT cells.region, cells.carrier, coalesce(pair.total_deliveries, 0) AS total_deliveries,
    coalesce(pair.failures, 0) AS failures, pair.failures / pair.total_deliveries AS failure_rate
FROM cells
LEFT JOIN pair_counts pair
    ON pair.region IS NOT DISTINCT FROM cells.region
    AND pair.carrier IS NOT DISTINCT FROM cells.carrier
