WITH covered AS (
    SELECT view_id, outcomes.*
    FROM slicer_views
    LEFT JOIN outcomes
        ON (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))
        AND (coalesce(len(carriers), 0) = 0 OR list_contains(carriers, carrier))
), overall AS (
    SELECT view_id, count(delivery_id) AS records, count(*) FILTER (is_delivered) AS delivered,
        count(*) FILTER (is_otif) AS otif, count(*) FILTER (is_failed) AS all_failures
    FROM covered
    GROUP BY view_id
), pairs AS (
    SELECT view_id, region, carrier, count(*) AS size, count(*) FILTER (is_failed) AS failures,
        percent(failures, size) AS rate
    FROM covered
    GROUP BY view_id, region, carrier
    HAVING size >= 15
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY rate DESC, region, carrier) <= 8
), worst AS (
    SELECT *, count(*) OVER (PARTITION BY view_id) AS listed,
        sum(failures) OVER (PARTITION BY view_id) AS listed_failures
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY rate DESC, region, carrier) = 1
), cause AS (
    SELECT view_id, failure_reason_code AS code, count(*) AS hits
    FROM covered
    WHERE is_failed
    GROUP BY view_id, code
    QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY hits DESC, code) = 1
)
SELECT view_id, percent(delivered, records) AS first_attempt_pct,
    percent(otif, records) AS otif_pct, records AS total_records, region AS worst_combo_region,
    carrier AS worst_combo_carrier, rate AS worst_combo_failure_rate, code AS top_failure_cause,
    percent(hits, all_failures) AS top_failure_cause_pct,
    coalesce(listed, 0)::INTEGER AS hotspot_count,
    coalesce(listed_failures, 0)::BIGINT AS hotspot_failures
FROM overall
LEFT JOIN worst USING (view_id)
LEFT JOIN cause USING (view_id)
