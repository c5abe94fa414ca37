WITH exported AS (
    SELECT * EXCLUDE (source_seq, scanned_at, export_date, is_first, is_newest)
    FROM clean_scans
    WHERE is_newest
), identical AS (
    SELECT * FROM exported INTERSECT SELECT * FROM deliveries
)
SELECT *,
    CASE
        WHEN delivery_id IN (SELECT delivery_id FROM identical) THEN 'unchanged'
        WHEN delivery_id IN (SELECT delivery_id FROM deliveries) THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM exported
UNION ALL
SELECT *, 'kept' FROM deliveries ANTI JOIN exported USING (delivery_id)
