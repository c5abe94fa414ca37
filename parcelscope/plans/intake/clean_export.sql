SELECT * EXCLUDE (source_seq, scanned_at, export_date, is_first, is_newest)
FROM clean_scans
WHERE is_first
