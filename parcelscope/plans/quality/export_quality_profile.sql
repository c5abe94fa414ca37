WITH cells AS (
    SELECT export_date, column_name, cell, coalesce(trim(cell, ' '), '') <> '' AS present
    FROM raw_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        region, carrier, delivery_status, ship_date, promised_delivery_date, actual_delivery_date,
        distance_miles
    ))
)
SELECT export_date, column_name, count(*) AS row_count,
    count(*) FILTER (NOT present) AS missing,
    count(DISTINCT cell) FILTER (present) AS distinct_values,
    (max(length(cell)) FILTER (present))::INTEGER AS max_length,
    count(*) FILTER (present AND CASE
        WHEN column_name LIKE '%date' THEN clean_date IS NULL
        WHEN column_name = 'distance_miles'
            THEN try_cast(regexp_extract(cell, '^ *([+-]?\d+) *$', 1) AS INTEGER) IS NULL
        ELSE clean_label <> cell
    END) AS dirty
FROM cells
LEFT JOIN clean_labels ON raw_label = cell
LEFT JOIN clean_dates ON date_text = cell
GROUP BY export_date, column_name
