SELECT view_id, count(delivery_id) AS delivery_count,
    avg(is_delivered::INTEGER) AS first_attempt_rate, avg(is_otif::INTEGER) AS otif_rate,
    avg(is_failed::INTEGER) AS failure_rate, avg(lead_time_days) AS avg_lead_time_days
FROM slicer_views
LEFT JOIN outcomes
    ON (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))
    AND (coalesce(len(carriers), 0) = 0 OR list_contains(carriers, carrier))
GROUP BY view_id
