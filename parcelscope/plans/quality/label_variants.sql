SELECT column_name, raw_label, clean_label, count(*) AS scans, min(source_seq) AS first_seq,
    scans / sum(scans) OVER (PARTITION BY column_name, clean_label) AS share_of_label
FROM raw_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (region, carrier, delivery_status))
JOIN clean_labels ON raw_label IS NOT DISTINCT FROM cell
GROUP BY column_name, raw_label, clean_label
