WITH standard (delivery_status, reason, arrives) AS (
    VALUES
        ('Delivered', NULL, true),
        ('Delivered - Late', NULL, true),
        ('Failed - Wrong Address', 'ADDR_ERR', false),
        ('Failed - Carrier Delay', 'CARRIER_DELAY', false),
        ('Failed - Customer Unavailable', 'CUST_UNAVAIL', false)
), checked AS (
    SELECT source_seq, delivery_id,
        'Unknown' IN (region, carrier) AS missing_label,
        ship_date IS NULL OR promised_delivery_date IS NULL AS missing_date,
        least(promised_delivery_date, actual_delivery_date) < ship_date AS date_order,
        coalesce(distance_miles, 0) < 1 AS bad_distance,
        arrives IS NULL AS unknown_status,
        arrives IS NOT NULL AND failure_reason_code IS DISTINCT FROM reason AS reason_mismatch,
        CASE arrives
            WHEN true THEN
                actual_delivery_date IS NULL OR coalesce(order_complete, '') NOT IN ('Y', 'N')
            WHEN false THEN actual_delivery_date IS NOT NULL OR order_complete IS NOT NULL
        END AS outcome_mismatch
    FROM clean_scans
    LEFT JOIN standard USING (delivery_status)
)
SELECT source_seq, rule, delivery_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (source_seq, delivery_id)) INTO NAME rule VALUE broken)
WHERE broken
