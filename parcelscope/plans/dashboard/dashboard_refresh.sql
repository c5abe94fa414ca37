WITH sliced AS (
    SELECT false AS all_regions, * FROM outcomes
    UNION ALL
    SELECT true, * REPLACE (NULL AS region) FROM outcomes
), shown AS (
    SELECT 'cards' AS visual, NULL::VARCHAR AS item, * FROM sliced
    UNION ALL SELECT 'carriers', carrier, * FROM sliced
    UNION ALL SELECT 'causes', failure_reason_code, * FROM sliced WHERE is_failed
    UNION ALL BY NAME SELECT 'cards' AS visual, true AS all_regions
)
SELECT all_regions, region, visual, item, count(delivery_id) AS delivery_count,
    avg(is_delivered::INTEGER) AS first_attempt_rate, avg(is_otif::INTEGER) AS otif_rate,
    avg(is_failed::INTEGER) AS failure_rate, avg(lead_time_days) AS avg_lead_time_days
FROM shown
GROUP BY ALL
