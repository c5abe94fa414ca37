SELECT region, carrier, failure_rate_pct,
    (failure_rate_pct - min(failure_rate_pct) OVER ())
        / nullif(max(failure_rate_pct) OVER () - min(failure_rate_pct) OVER (), 0) AS severity
FROM failure_hotspots
