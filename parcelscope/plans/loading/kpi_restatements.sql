WITH versions AS (
    SELECT delivery_id, export_date, source_seq, date_trunc('month', ship_date)::DATE AS ship_month,
        is_delivered, is_otif, is_failed
    FROM scan_outcomes
    UNION ALL
    SELECT delivery_id, NULL, NULL, ship_month, is_delivered, is_otif, is_failed FROM outcomes
), reported AS (
    SELECT *, [ship_month::TEXT, is_delivered::TEXT, is_otif::TEXT, is_failed::TEXT]::TEXT AS state
    FROM (SELECT DISTINCT export_date AS report_date FROM raw_export)
    JOIN versions ON export_date IS NULL OR export_date <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, delivery_id ORDER BY source_seq DESC) = 1
), compared AS (
    SELECT *, state <> arg_max(state, report_date) OVER (PARTITION BY delivery_id) AS differs
    FROM reported
)
SELECT report_date, ship_month, count(*) AS total_deliveries,
    count(*) FILTER (is_delivered) AS delivered, count(*) FILTER (is_otif) AS otif,
    count(*) FILTER (is_failed) AS failures, count(*) FILTER (differs) AS restated
FROM compared
GROUP BY report_date, ship_month
