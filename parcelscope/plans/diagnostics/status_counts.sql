SELECT row_number() OVER (ORDER BY count(*) DESC, delivery_status)::INTEGER AS rank,
    delivery_status, count(*) AS delivery_count
FROM deliveries
WHERE delivery_status IS NOT NULL
GROUP BY delivery_status
