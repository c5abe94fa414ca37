-- Every date text that occurs, with the date it stands for, if any.
WITH texts AS (
    SELECT DISTINCT unnest([ship_date, promised_delivery_date, actual_delivery_date]) AS date_text
    FROM raw_export
    UNION
    SELECT unnest([ship_date, promised_delivery_date, actual_delivery_date]) FROM judged_lines
), trimmed AS (
    SELECT date_text, trim(date_text, ' ') AS bare FROM texts
)
SELECT date_text,
    CASE
        WHEN contains(bare, '0000') THEN NULL
        WHEN regexp_full_match(bare, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(bare, '%m/%d/%Y')
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN try_strptime(bare, '%Y-%m-%d')
        WHEN regexp_full_match(bare, '\d{1,2}-[A-Za-z]{3}-\d{4}')
            THEN try_strptime(bare, '%d-%b-%Y')
    END::DATE AS clean_date
FROM trimmed
