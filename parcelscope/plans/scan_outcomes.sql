-- Every clean scan with its outcome.
SELECT *,
    delivery_status IN ('Delivered', 'Delivered - Late') AS is_delivered,
    starts_with(delivery_status, 'Failed') AS is_failed,
    (order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date) IS TRUE
        AS kept_promise,
    delivery_status = 'Delivered' AND kept_promise AS is_otif
FROM clean_scans
