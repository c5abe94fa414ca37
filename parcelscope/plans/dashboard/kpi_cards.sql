SELECT count(*) AS total_records, avg(is_delivered::INTEGER) AS first_attempt_rate,
    avg(is_otif::INTEGER) AS otif_rate, avg(lead_time_days) AS avg_lead_time_days,
    (SELECT round(100 * max(failure_rate_pct)) / 10000 FROM failure_hotspots) AS worst_hotspot_rate
FROM outcomes
