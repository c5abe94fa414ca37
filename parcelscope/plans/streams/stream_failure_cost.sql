SELECT carrier, date_trunc('month', scanned_at)::DATE AS scan_month, count(*) AS failures,
    sum(coalesce(cost_per_failure, 0))::DECIMAL(22, 2) AS failure_cost
FROM scan_outcomes
LEFT JOIN prices USING (failure_reason_code)
WHERE is_first AND is_failed
GROUP BY carrier, scan_month
