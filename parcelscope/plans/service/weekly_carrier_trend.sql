WITH weekly AS (
    SELECT carrier, date_trunc('week', ship_date)::DATE AS week_start,
        count(*) AS total_deliveries, count(*) FILTER (is_delivered) AS delivered,
        count(*) FILTER (is_otif) AS otif,
        percent(delivered, total_deliveries) AS first_attempt_pct,
        percent(otif, total_deliveries) AS otif_pct
    FROM outcomes
    WHERE ship_date IS NOT NULL
    GROUP BY carrier, week_start
)
SELECT later.* EXCLUDE (delivered, otif), round(later.otif_pct - earlier.otif_pct, 2) AS otif_change
FROM weekly later
LEFT JOIN weekly earlier
    ON earlier.carrier IS NOT DISTINCT FROM later.carrier
    AND earlier.week_start = later.week_start - 7
