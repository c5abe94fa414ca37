WITH judged AS (
    SELECT *, (scanned_at + INTERVAL 72 HOURS < max(scanned_at) OVER earlier_pulls) IS TRUE AS late
    FROM scan_outcomes
    WINDOW earlier_pulls AS (
        ORDER BY export_date GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT scanned_at::DATE AS scan_date, count(*) FILTER (NOT late) AS accepted_scans,
    count(*) FILTER (NOT late AND is_failed) AS accepted_failures,
    count(*) FILTER (late) AS late_scans
FROM judged
GROUP BY scan_date
