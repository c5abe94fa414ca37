SELECT carrier, report_date, count(*) AS in_transit,
    count(*) FILTER (promised_delivery_date <= report_date) AS overdue
FROM outcomes
JOIN (SELECT DISTINCT ship_date AS report_date FROM deliveries)
    ON ship_date <= report_date AND report_date < actual_delivery_date
WHERE is_delivered
GROUP BY carrier, report_date
