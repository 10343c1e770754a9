-- Legacy dumps in the clean sales-line schema.
WITH dedup AS (
    SELECT DISTINCT ON (source_file, row_no) * FROM legacy_bill_lines
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(billing_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                     THEN try_strptime(billing_date, '%d.%m.%Y')
                WHEN regexp_full_match(billing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(billing_date, '%Y-%m-%d') END AS day,
           trim(smart_card, E' \t\n\r\f\v') AS card
    FROM dedup
)
SELECT source_file AS export_file, row_no, calendar_month, day AS billing_date,
       CASE WHEN regexp_full_match(billing_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN
           day + to_seconds(CAST(substr(billing_time, 1, 2) AS INTEGER) * 3600
                            + CAST(substr(billing_time, 4, 2) AS INTEGER) * 60
                            + CAST(substr(billing_time, 7, 2) AS INTEGER)) END AS billed_at,
       bill_number AS bill_id, line_seq,
       CASE WHEN regexp_full_match(card, '[0-9]+') THEN TRY_CAST(card AS BIGINT)
            WHEN regexp_full_match(card, '[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+')
                 AND (length(regexp_extract(card, '\.([0-9]*?)0*[eE]', 1))
                      - length(regexp_extract(card, '^[0-9]*?(0*)(\.0*)?[eE]', 1))
                      <= TRY_CAST(regexp_extract(card, '[eE]([+-]?[0-9]+)$', 1) AS INTEGER)
                      OR regexp_matches(card, '^0+(\.0*)?[eE]'))
                 THEN TRY_CAST(TRY_CAST(card AS DECIMAL(38, 0)) AS BIGINT) END AS customer_id,
       plant, brick, class_name AS item, CAST(NULL AS VARCHAR) AS family,
       material_name AS material,
       CAST(sales_qty AS DECIMAL(18, 3)) AS qty, CAST(gross_sales AS DECIMAL(18, 2)) AS gross,
       CAST(NULL AS TIMESTAMP) AS loaded_at
FROM parsed
WHERE day IS NOT NULL
