-- Deliveries and failures of every region and carrier pair.
SELECT region, carrier, count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures
FROM outcomes
GROUP BY region, carrier
