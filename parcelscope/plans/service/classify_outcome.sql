SELECT delivery_id, delivery_status,
    CASE
        WHEN failure_reason_code = 'ADDR_ERR' THEN 'Failed - Wrong Address'
        WHEN failure_reason_code = 'CARRIER_DELAY' THEN 'Failed - Carrier Delay'
        WHEN failure_reason_code = 'CUST_UNAVAIL' THEN 'Failed - Customer Unavailable'
        WHEN actual_delivery_date > promised_delivery_date THEN 'Delivered - Late'
        WHEN actual_delivery_date IS NOT NULL THEN 'Delivered'
    END AS derived_status,
    derived_status IS NOT DISTINCT FROM delivery_status AS agrees
FROM deliveries
