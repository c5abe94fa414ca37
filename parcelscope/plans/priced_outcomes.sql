-- Every stored delivery with what it cost.
SELECT *, if(is_failed, coalesce(cost_per_failure, 0), 0) AS cost
FROM outcomes
LEFT JOIN prices USING (failure_reason_code)
