WITH raw AS (
    SELECT delivery_id, count(*) AS raw_versions
    FROM (SELECT DISTINCT * EXCLUDE (source_seq, scanned_at, export_date) FROM raw_export)
    GROUP BY delivery_id
)
SELECT delivery_id, count(*) AS scans, min(source_seq) AS first_seq, max(source_seq) AS last_seq,
    raw_versions,
    count(DISTINCT (
        order_id, region, carrier, ship_date, promised_delivery_date, actual_delivery_date,
        delivery_status, failure_reason_code, order_complete, distance_miles
    )) AS clean_versions,
    concat_ws(
        ',',
        if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
        if(count(DISTINCT [region]) > 1, 'region', NULL),
        if(count(DISTINCT [carrier]) > 1, 'carrier', NULL),
        if(count(DISTINCT [ship_date]) > 1, 'ship_date', NULL),
        if(count(DISTINCT [promised_delivery_date]) > 1, 'promised_delivery_date', NULL),
        if(count(DISTINCT [actual_delivery_date]) > 1, 'actual_delivery_date', NULL),
        if(count(DISTINCT [delivery_status]) > 1, 'delivery_status', NULL),
        if(count(DISTINCT [failure_reason_code]) > 1, 'failure_reason_code', NULL),
        if(count(DISTINCT [order_complete]) > 1, 'order_complete', NULL),
        if(count(DISTINCT [distance_miles]) > 1, 'distance_miles', NULL)
    ) AS conflicting_columns
FROM clean_scans
JOIN raw USING (delivery_id)
GROUP BY delivery_id, raw_versions
HAVING scans > 1
