WITH causes AS (
    SELECT pair.region, pair.carrier, failure_reason_code, pair.failures, count(*) AS failure_count
    FROM failure_hotspots pair
    JOIN outcomes parcel
        ON parcel.region IS NOT DISTINCT FROM pair.region
        AND parcel.carrier IS NOT DISTINCT FROM pair.carrier
    WHERE is_failed
    GROUP BY ALL
)
SELECT region, carrier, causes.failure_reason_code, causes.failure_count,
    percent(causes.failure_count, failures) AS pct_of_failures,
    overall.pct_of_failures AS overall_pct,
    rank() OVER (PARTITION BY region, carrier ORDER BY causes.failure_count DESC) = 1
        AS is_top_cause
FROM causes
JOIN root_cause_breakdown overall
    ON overall.failure_reason_code IS NOT DISTINCT FROM causes.failure_reason_code
