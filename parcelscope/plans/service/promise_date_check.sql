WITH first_entries AS (
    SELECT DISTINCT ON (order_id) order_id, entry_id, lead_days AS agreed
    FROM order_terms
    ORDER BY entry_id
)
SELECT delivery_id, entry_id IS NOT NULL AS matched, if(matched, agreed, 3) AS lead_days,
    CASE
        WHEN lead_days BETWEEN DATE '0001-01-01' - ship_date AND DATE '9999-12-31' - ship_date
            THEN ship_date + lead_days
    END AS expected_promise_date,
    (promised_delivery_date - expected_promise_date)::INTEGER AS gap_days
FROM deliveries
LEFT JOIN first_entries USING (order_id)
