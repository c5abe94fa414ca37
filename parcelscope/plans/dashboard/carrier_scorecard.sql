SELECT carrier, avg(lead_time_days) AS avg_lead_time_days, count(*) AS delivery_count
FROM outcomes
GROUP BY carrier
