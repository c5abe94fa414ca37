SELECT file_name, line_no, verdict, * EXCLUDE (file_name, line_no, verdict)
FROM judged_lines
WHERE verdict <> 'skipped'
