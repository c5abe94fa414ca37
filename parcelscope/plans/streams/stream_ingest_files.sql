SELECT file_name, count(*) AS line_count, count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'ok') AS accepted,
    count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'bad_id') AS bad_id
FROM judged_lines
GROUP BY file_name
