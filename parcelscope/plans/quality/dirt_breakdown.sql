WITH kinds AS (
    SELECT column_name, count(*) OVER (PARTITION BY column_name) AS all_scans,
        CASE
            WHEN coalesce(trim(cell, ' '), '') = '' THEN 'missing'
            WHEN column_name LIKE '%date' THEN CASE
                WHEN clean_date IS NULL THEN 'unreadable'
                WHEN contains(cell, '/') THEN 'M/d/yyyy'
                WHEN regexp_matches(cell, '[A-Za-z]') THEN 'd-MMM-yyyy'
                ELSE 'yyyy-MM-dd'
            END
            WHEN regexp_matches(cell, '[\x00-\x1F]') THEN 'control_characters'
            WHEN regexp_matches(cell, '^ | $|  ') THEN 'stray_spaces'
            WHEN clean_label <> cell THEN 'wrong_case'
            ELSE 'clean'
        END AS kind
    FROM raw_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        region, carrier, delivery_status, ship_date, promised_delivery_date, actual_delivery_date
    ))
    LEFT JOIN clean_labels ON raw_label = cell
    LEFT JOIN clean_dates ON date_text = cell
)
SELECT column_name, kind, count(*) AS scans, percent(scans, all_scans) AS pct_of_column
FROM kinds
GROUP BY column_name, kind, all_scans
