SELECT region, avg(lead_time_days) AS avg_lead_time_days FROM outcomes GROUP BY region
