-- Every uploaded line with its verdict and values.
WITH split AS (
    SELECT file_name, line_no,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line,
        regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AS well_quoted,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields
    FROM export_lines
), headers AS (
    SELECT *, list_transform(fields, lambda field: lower(field)) AS names FROM split WHERE is_header
), placed AS (
    SELECT body.file_name, body.line_no, head.names,
        body.line IN ('', head.line, chr(65279) || head.line) AS skipped,
        body.well_quoted AND head.well_quoted AND len(body.fields) = len(head.fields) AS fits,
        if(fits, body.fields, NULL) AS cells
    FROM split body
    JOIN headers head USING (file_name)
)
SELECT file_name, line_no,
    cells[list_position(names, 'delivery_id')] AS delivery_id,
    cells[list_position(names, 'order_id')] AS order_id,
    cells[list_position(names, 'region')] AS region,
    cells[list_position(names, 'carrier')] AS carrier,
    cells[list_position(names, 'ship_date')] AS ship_date,
    cells[list_position(names, 'promised_delivery_date')] AS promised_delivery_date,
    cells[list_position(names, 'actual_delivery_date')] AS actual_delivery_date,
    cells[list_position(names, 'delivery_status')] AS delivery_status,
    cells[list_position(names, 'failure_reason_code')] AS failure_reason_code,
    cells[list_position(names, 'order_complete')] AS order_complete,
    cells[list_position(names, 'distance_miles')] AS distance_miles,
    CASE
        WHEN skipped THEN 'skipped'
        WHEN NOT fits THEN 'malformed'
        WHEN regexp_full_match(delivery_id, ' *\d{1,18} *') THEN 'ok'
        ELSE 'bad_id'
    END AS verdict
FROM placed
