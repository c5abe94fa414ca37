WITH windowed AS (
    SELECT carrier, is_failed, scanned_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM scan_outcomes
    WHERE is_first
)
SELECT carrier, window_start, count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures,
    failures / total_deliveries AS failure_rate
FROM windowed
GROUP BY carrier, window_start
HAVING total_deliveries >= 15 AND 10 * failures >= 3 * total_deliveries
