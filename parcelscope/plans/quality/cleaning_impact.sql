WITH staged AS (
    SELECT 'raw' AS stage, raw.region, raw.carrier, raw.delivery_status AS status, kept_promise
    FROM raw_export raw
    JOIN scan_outcomes USING (source_seq)
    UNION ALL
    SELECT 'standardized', region, carrier, delivery_status, kept_promise FROM scan_outcomes
    UNION ALL
    SELECT 'deduplicated', region, carrier, delivery_status, kept_promise FROM scan_outcomes
    WHERE is_first
), counted AS (
    SELECT stage, count(kept_promise) AS row_count,
        count(DISTINCT (region, carrier)) FILTER (kept_promise IS NOT NULL) AS pair_count,
        count(*) FILTER (status IN ('Delivered', 'Delivered - Late')) AS delivered,
        count(*) FILTER (status = 'Delivered' AND kept_promise) AS otif,
        count(*) FILTER (translate(status[:6], 'FAILED', 'failed') = 'failed') AS failures
    FROM unnest(['raw', 'standardized', 'deduplicated']) stages (stage)
    LEFT JOIN staged USING (stage)
    GROUP BY stage
)
SELECT stage, row_count, pair_count, percent(delivered, row_count) AS first_attempt_pct,
    percent(otif, row_count) AS otif_pct, percent(failures, row_count) AS failure_rate_pct
FROM counted
