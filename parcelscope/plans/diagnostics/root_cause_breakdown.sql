WITH causes AS (
    SELECT failure_reason_code, count(*) AS failure_count, sum(count(*)) OVER () AS all_failures
    FROM outcomes
    WHERE is_failed
    GROUP BY failure_reason_code
)
SELECT row_number() OVER (ORDER BY failure_count DESC, failure_reason_code)::INTEGER AS rank,
    failure_reason_code, failure_count, percent(failure_count, all_failures) AS pct_of_failures
FROM causes
