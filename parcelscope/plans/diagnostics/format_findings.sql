WITH texts AS (
    SELECT format('{:,}', total_records) AS total_records,
        round(first_attempt_pct::DECIMAL(5, 2), 1) || '%' AS first_attempt_rate,
        round(otif_pct::DECIMAL(5, 2), 1) || '%' AS otif_rate,
        round(worst_combo_failure_rate::DECIMAL(5, 2), 1) || '%' AS worst_failure_rate,
        format(
            'Worst-performing combination: {} in {} region', worst_combo_carrier, worst_combo_region
        ) AS worst_pair,
        format(
            'Top failure cause: {} ({}% of all failures)', top_failure_cause, top_failure_cause_pct
        ) AS top_cause
    FROM headline
)
SELECT * FROM texts UNPIVOT INCLUDE NULLS (display FOR item IN (COLUMNS(*)))
