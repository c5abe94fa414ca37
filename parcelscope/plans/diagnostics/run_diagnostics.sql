SELECT first_attempt_pct, (SELECT otif_pct FROM otif_rate) AS otif_pct,
    overall.total_deliveries AS total_records,
    pair.region AS worst_combo_region, pair.carrier AS worst_combo_carrier,
    pair.failure_rate_pct AS worst_combo_failure_rate,
    cause.failure_reason_code AS top_failure_cause, cause.pct_of_failures AS top_failure_cause_pct
FROM first_attempt_rate overall
LEFT JOIN failure_hotspots pair ON pair.rank = 1
LEFT JOIN root_cause_breakdown cause ON cause.rank = 1
