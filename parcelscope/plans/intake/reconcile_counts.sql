SELECT count(*) AS raw_rows, count(DISTINCT delivery_id) AS clean_rows,
    raw_rows - clean_rows AS rows_removed
FROM raw_export
