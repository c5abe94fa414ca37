WITH bands AS (
    SELECT carrier, band_start, count(*) AS total_deliveries,
        count(*) FILTER (is_failed) AS failures, count(*) FILTER (is_otif) AS otif,
        avg(lead_time_days) AS avg_lead_time_days
    FROM outcomes
    GROUP BY carrier, band_start
)
SELECT carrier, band_start, total_deliveries,
    percent(failures, total_deliveries) AS failure_rate_pct,
    percent(otif, total_deliveries) AS otif_pct, avg_lead_time_days
FROM bands
