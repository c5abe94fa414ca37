SELECT grouping(region) = 0 AS by_region, grouping(carrier) = 0 AS by_carrier,
    grouping(ship_month) = 0 AS by_month, region, carrier, ship_month, count(*) AS delivery_count,
    avg(is_delivered::INTEGER) AS first_attempt_rate, avg(is_otif::INTEGER) AS otif_rate,
    avg(is_failed::INTEGER) AS failure_rate, avg(lead_time_days) AS avg_lead_time_days,
    avg(distance_miles) AS avg_distance_miles
FROM outcomes
GROUP BY CUBE (region, carrier, ship_month)
HAVING delivery_count > 0
