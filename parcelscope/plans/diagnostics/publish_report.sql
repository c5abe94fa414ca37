SELECT 'raw_preview' AS table_name, count(*) AS row_count FROM raw_preview
UNION ALL SELECT 'cleaning_audit', count(*) FROM raw_export
UNION ALL SELECT 'kpi_cards', count(*) FROM kpi_cards
UNION ALL SELECT 'headline', count(*) FROM run_diagnostics
UNION ALL SELECT 'failure_hotspots', count(*) FROM failure_hotspots
UNION ALL SELECT 'root_cause_breakdown', count(*) FROM root_cause_breakdown
UNION ALL SELECT 'lead_time_stats', count(*) FROM lead_time_stats
