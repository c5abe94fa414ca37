SELECT order_id, count(*) AS total_deliveries, count(*) FILTER (is_failed) AS failures,
    count(*) FILTER (is_otif) AS otif, bool_and(is_otif) AS order_is_otif,
    count(DISTINCT carrier) AS carrier_count, min(ship_date) AS first_ship_date,
    max(actual_delivery_date) AS last_actual_date
FROM outcomes
WHERE order_id IS NOT NULL
GROUP BY order_id
