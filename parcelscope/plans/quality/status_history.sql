WITH marked AS (
    SELECT *, delivery_status IS DISTINCT FROM lag(delivery_status) OVER (
        PARTITION BY delivery_id ORDER BY scanned_at, source_seq
    ) AS changes
    FROM clean_scans
), numbered AS (
    SELECT *, sum(changes::INTEGER) OVER (
        PARTITION BY delivery_id ORDER BY scanned_at, source_seq
    )::INTEGER AS spell_no
    FROM marked
)
SELECT delivery_id, spell_no, delivery_status, min(scanned_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY delivery_id ORDER BY spell_no) AS valid_to,
    count(*) AS scans
FROM numbered
GROUP BY delivery_id, spell_no, delivery_status
