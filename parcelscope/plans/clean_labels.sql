-- Every label that occurs, with its clean form, cased one code point at a time.
WITH spellings AS (
    SELECT unnest([region, carrier, delivery_status]) AS raw_label FROM raw_export
    UNION
    SELECT carrier FROM deliveries
    UNION
    SELECT unnest([region, carrier, delivery_status]) FROM judged_lines
), tidied AS (
    SELECT raw_label,
        regexp_replace(raw_label, '[\x00-\x1F]', '', 'g') AS printable,
        regexp_extract_all(regexp_replace(trim(printable, ' '), ' +', ' ', 'g'), '.') AS points
    FROM spellings
)
SELECT raw_label,
    coalesce(nullif(array_to_string(list_transform(points, lambda point, place: CASE
        WHEN NOT regexp_matches(point, '\pL') THEN point
        WHEN place > 1 AND regexp_matches(points[place - 1], '\pL') THEN lower(point)
        ELSE upper(point)
    END), ''), ''), 'Unknown') AS clean_label
FROM tidied
