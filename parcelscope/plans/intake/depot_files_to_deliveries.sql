WITH first_lines AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_id::BIGINT) AS scans
    FROM judged_lines
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY delivery_id::BIGINT ORDER BY file_name, line_no) = 1
)
SELECT delivery_id::BIGINT AS delivery_id,
    try_cast(regexp_extract(order_id, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS order_id,
    region.clean_label AS region, carrier.clean_label AS carrier, shipped.clean_date AS ship_date,
    promised.clean_date AS promised_delivery_date, arrived.clean_date AS actual_delivery_date,
    status.clean_label AS delivery_status, failure_reason_code, order_complete,
    try_cast(regexp_extract(distance_miles, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS distance_miles,
    file_name, line_no, scans
FROM first_lines line
JOIN clean_labels region ON region.raw_label IS NOT DISTINCT FROM line.region
JOIN clean_labels carrier ON carrier.raw_label IS NOT DISTINCT FROM line.carrier
JOIN clean_labels status ON status.raw_label IS NOT DISTINCT FROM line.delivery_status
LEFT JOIN clean_dates shipped ON shipped.date_text = line.ship_date
LEFT JOIN clean_dates promised ON promised.date_text = line.promised_delivery_date
LEFT JOIN clean_dates arrived ON arrived.date_text = line.actual_delivery_date
