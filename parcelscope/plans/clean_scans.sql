-- Every scan with clean values, and whether it is the first or the newest of its delivery.
SELECT scan.* REPLACE (
        region.clean_label AS region,
        carrier.clean_label AS carrier,
        shipped.clean_date AS ship_date,
        promised.clean_date AS promised_delivery_date,
        arrived.clean_date AS actual_delivery_date,
        status.clean_label AS delivery_status,
        nullif(failure_reason_code, '') AS failure_reason_code,
        nullif(order_complete, '') AS order_complete,
        try_cast(regexp_extract(distance_miles, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS distance_miles
    ),
    source_seq = min(source_seq) OVER (PARTITION BY delivery_id) AS is_first,
    source_seq = max(source_seq) OVER (PARTITION BY delivery_id) AS is_newest
FROM raw_export scan
JOIN clean_labels region ON region.raw_label IS NOT DISTINCT FROM scan.region
JOIN clean_labels carrier ON carrier.raw_label IS NOT DISTINCT FROM scan.carrier
JOIN clean_labels status ON status.raw_label IS NOT DISTINCT FROM scan.delivery_status
LEFT JOIN clean_dates shipped ON shipped.date_text = scan.ship_date
LEFT JOIN clean_dates promised ON promised.date_text = scan.promised_delivery_date
LEFT JOIN clean_dates arrived ON arrived.date_text = scan.actual_delivery_date
