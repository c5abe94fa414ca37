SELECT * EXCLUDE (verdict) RENAME (line_no AS position) FROM judged_lines WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT source_seq AS position, delivery_id::VARCHAR AS delivery_id, order_id::VARCHAR AS order_id,
    * EXCLUDE (source_seq, delivery_id, order_id, scanned_at, export_date)
FROM raw_export
