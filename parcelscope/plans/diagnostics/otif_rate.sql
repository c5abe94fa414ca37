SELECT count(*) AS total_deliveries, count(*) FILTER (is_otif) AS otif,
    percent(otif, total_deliveries) AS otif_pct
FROM outcomes
