-- Clean sales lines of the current export layout: no subtotal rows, no
-- malformed-time rows, copies and re-exported lines once (earliest load wins).
WITH accepted AS (
    SELECT *
    FROM bill_lines
    WHERE calendar_month IS DISTINCT FROM 'Result'
      AND (billing_time IS NULL
           OR regexp_full_match(billing_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
), ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY CASE WHEN line_seq IS NOT NULL THEN bill_number END,
                            CASE WHEN bill_number IS NOT NULL THEN line_seq END,
                            CASE WHEN bill_number IS NULL OR line_seq IS NULL THEN export_file END,
                            CASE WHEN bill_number IS NULL OR line_seq IS NULL THEN row_no END
               ORDER BY loaded_at, export_file, row_no) AS rn
    FROM accepted
)
SELECT export_file, row_no, calendar_month, billing_date,
       CASE WHEN billing_time IS NOT NULL THEN
           billing_date + to_seconds(CAST(substr(billing_time, 1, 2) AS INTEGER) * 3600
                                     + CAST(substr(billing_time, 4, 2) AS INTEGER) * 60
                                     + CAST(substr(billing_time, 7, 2) AS INTEGER))
       END AS billed_at,
       bill_number AS bill_id, line_seq, smart_card AS customer_id, plant, brick,
       class_name AS item, family_name AS family, material_name AS material,
       sales_qty AS qty, gross_sales AS gross, loaded_at
FROM ranked
WHERE rn = 1
