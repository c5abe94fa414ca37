-- Every stored delivery with its outcome.
SELECT *,
    (delivery_status IN ('Delivered', 'Delivered - Late')) IS TRUE AS is_delivered,
    (translate(delivery_status[:6], 'FAILED', 'failed') = 'failed') IS TRUE AS is_failed,
    (order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date) IS TRUE
        AS kept_promise,
    (delivery_status = 'Delivered' AND kept_promise) IS TRUE AS is_otif,
    if(is_delivered, actual_delivery_date - ship_date, NULL)::INTEGER AS lead_time_days,
    date_trunc('month', ship_date)::DATE AS ship_month,
    if(distance_miles >= 0, distance_miles // 100 * 100, NULL) AS band_start
FROM deliveries
