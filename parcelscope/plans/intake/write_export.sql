SELECT row_number() OVER (ORDER BY source_seq) AS position,
    nullif(COLUMNS(* EXCLUDE (source_seq, scanned_at, export_date))::VARCHAR, '') AS '\0'
FROM raw_export
