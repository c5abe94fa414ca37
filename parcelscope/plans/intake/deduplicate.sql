SELECT DISTINCT ON (delivery_id) * FROM raw_export ORDER BY source_seq
