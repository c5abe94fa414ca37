WITH spans AS (
    SELECT *,
        sign(promised_delivery_date - ship_date + 0.5) AS direction,
        generate_series(
            least(ship_date, promised_delivery_date),
            greatest(ship_date, promised_delivery_date),
            INTERVAL 1 DAY
        ) AS days
    FROM clean_scans
)
SELECT source_seq, raw.delivery_id,
    raw.region AS region_raw, spans.region AS region_clean,
    raw.carrier AS carrier_raw, spans.carrier AS carrier_clean,
    raw.delivery_status AS status_raw, spans.delivery_status AS status_clean,
    (direction * len(list_filter(days, lambda day: isodow(day) <= 5)))::INTEGER
        AS promised_business_days
FROM raw_export raw
JOIN spans USING (source_seq)
