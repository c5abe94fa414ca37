WITH judged AS (
    SELECT carrier,
        is_delivered AND (
            delivery_status = 'Delivered - Late' OR actual_delivery_date > promised_delivery_date
        ) AS late,
        is_delivered AND order_complete = 'N' AS incomplete,
        CASE
            WHEN is_otif THEN 'otif'
            WHEN is_failed THEN 'failed'
            WHEN late AND incomplete THEN 'late_and_incomplete'
            WHEN late THEN 'late'
            WHEN incomplete THEN 'incomplete'
            ELSE 'other'
        END AS outcome,
        count(*) OVER (PARTITION BY carrier) AS volume
    FROM outcomes
)
SELECT carrier, outcome, count(*) AS delivery_count,
    percent(delivery_count, volume) AS pct_of_carrier
FROM judged
GROUP BY carrier, outcome, volume
