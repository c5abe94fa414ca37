SELECT date_trunc('month', ship_date)::DATE AS ship_month, region, carrier,
    count(*) AS total_deliveries,
    count(*) FILTER (delivery_status IN ('Delivered', 'Delivered - Late')) AS delivered,
    count(*) FILTER (
        delivery_status = 'Delivered' AND order_complete = 'Y'
        AND actual_delivery_date <= promised_delivery_date
    ) AS otif,
    count(*) FILTER (translate(delivery_status[:6], 'FAILED', 'failed') = 'failed') AS failures
FROM upsert_deliveries
GROUP BY ALL
