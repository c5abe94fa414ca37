WITH clean AS (
    SELECT * FROM scan_outcomes WHERE is_first
), overall AS (
    SELECT count(*) AS records, count(*) FILTER (is_delivered) AS delivered,
        count(*) FILTER (is_otif) AS otif, count(*) FILTER (is_failed) AS all_failures
    FROM clean
), pair AS (
    SELECT region, carrier, count(*) AS size, count(*) FILTER (is_failed) AS failures,
        percent(failures, size)::DECIMAL(5, 2) AS worst
    FROM clean
    GROUP BY region, carrier
    HAVING size >= 15
    ORDER BY worst DESC, region, carrier
    LIMIT 1
), cause AS (
    SELECT failure_reason_code AS code, count(*) AS hits
    FROM clean
    WHERE is_failed
    GROUP BY code
    ORDER BY hits DESC, code
    LIMIT 1
), texts AS (
    SELECT format('{:,}', records) AS total_records,
        round(percent(delivered, records)::DECIMAL(5, 2), 1) || '%' AS first_attempt_rate,
        round(percent(otif, records)::DECIMAL(5, 2), 1) || '%' AS otif_rate,
        round(worst, 1) || '%' AS worst_failure_rate,
        format('Worst-performing combination: {} in {} region', carrier, region) AS worst_pair,
        format('Top failure cause: {} ({}% of all failures)', code, percent(hits, all_failures))
            AS top_cause
    FROM overall POSITIONAL JOIN pair POSITIONAL JOIN cause
)
SELECT * FROM texts UNPIVOT INCLUDE NULLS (display FOR item IN (COLUMNS(*)))
