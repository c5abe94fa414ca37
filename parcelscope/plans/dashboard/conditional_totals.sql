WITH matching AS (
    SELECT region, carrier,
        delivery_status = 'Delivered - Late' AND order_complete = 'Y' AND distance_miles >= 300
            AS qualifies,
        if(qualifies, distance_miles, 0) AS miles
    FROM deliveries
)
SELECT region, carrier, count(*) FILTER (qualifies) AS matching_rows,
    sum(miles)::BIGINT AS matching_miles
FROM matching
GROUP BY region, carrier
