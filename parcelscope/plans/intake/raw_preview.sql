SELECT * EXCLUDE (scanned_at, export_date) FROM raw_export ORDER BY source_seq LIMIT 150
