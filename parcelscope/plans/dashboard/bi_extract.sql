SELECT * REPLACE (
    delivery_id::VARCHAR AS delivery_id,
    order_id::VARCHAR AS order_id,
    nullif(region, '') AS region,
    nullif(carrier, '') AS carrier,
    nullif(delivery_status, '') AS delivery_status,
    nullif(failure_reason_code, '') AS failure_reason_code,
    nullif(order_complete, '') AS order_complete
)
FROM deliveries
