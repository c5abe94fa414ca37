WITH judged AS (
    SELECT export_date, delivery_id IN (SELECT delivery_id FROM deliveries) AS was_stored,
        row_number() OVER (PARTITION BY delivery_id ORDER BY export_date, source_seq) AS copy
    FROM raw_export
)
SELECT export_date, count(*) AS rows_read,
    count(*) FILTER (NOT was_stored AND copy = 1) AS inserted,
    count(*) FILTER (was_stored) AS already_stored,
    count(*) FILTER (NOT was_stored AND copy > 1) AS repeated,
    ((SELECT count(*) FROM deliveries) + sum(inserted) OVER (ORDER BY export_date))::BIGINT
        AS table_rows
FROM judged
GROUP BY export_date
