WITH latest AS (
    SELECT delivery_id, last(delivery_status ORDER BY scanned_at, source_seq) AS delivery_status,
        max(scanned_at) AS last_scanned_at, count(*) AS scans, bool_or(is_failed) AS ever_failed
    FROM scan_outcomes
    GROUP BY delivery_id
)
SELECT *, ever_failed AND delivery_status IN ('Delivered', 'Delivered - Late') AS recovered
FROM latest
