WITH sorted AS (
    SELECT region, carrier, count(*) AS n, list(lead_time_days ORDER BY lead_time_days) AS days
    FROM outcomes
    WHERE lead_time_days IS NOT NULL
    GROUP BY region, carrier
)
SELECT region, carrier, n AS n_deliveries,
    days[(50 * n + 99) // 100] AS p50_days, days[(90 * n + 99) // 100] AS p90_days,
    days[(95 * n + 99) // 100] AS p95_days, days[(99 * n + 99) // 100] AS p99_days,
    days[n] AS max_days
FROM sorted
