-- The first entry of each code in the rate card.
SELECT DISTINCT ON (failure_reason_code) failure_reason_code, cost_per_failure
FROM rate_card
ORDER BY entry_no
