WITH opened AS (
    SELECT * FROM scan_outcomes
    WHERE is_failed
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY scanned_at, source_seq) = 1
), cases AS (
    SELECT opened.carrier, opened.scanned_at AS opened_at, min(later.scanned_at) AS recovered_at
    FROM opened
    LEFT JOIN scan_outcomes later ON later.delivery_id = opened.delivery_id AND later.is_delivered
        AND (later.scanned_at, later.source_seq) > (opened.scanned_at, opened.source_seq)
    GROUP BY opened.delivery_id, opened.carrier, opened.scanned_at
), ages AS (
    SELECT carrier, (coalesce(recovered_at, ended_at)::DATE - opened_at::DATE)::INTEGER AS age_days,
        sum(count(*)) OVER (PARTITION BY carrier ORDER BY age_days DESC)::BIGINT AS at_risk,
        count(recovered_at) AS recovered, count(*) - count(recovered_at) AS still_open
    FROM cases, (SELECT max(scanned_at) AS ended_at FROM raw_export)
    GROUP BY carrier, age_days
)
SELECT *,
    1 - product(1 - recovered / at_risk) OVER (PARTITION BY carrier ORDER BY age_days)
        AS recovered_share
FROM ages
