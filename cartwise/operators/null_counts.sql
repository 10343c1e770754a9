-- uses: ingest_sales_exports
UNPIVOT (
    SELECT count(*) - count(export_file) AS export_file, count(*) - count(row_no) AS row_no,
           count(*) - count(calendar_month) AS calendar_month,
           count(*) - count(billing_date) AS billing_date, count(*) - count(billed_at) AS billed_at,
           count(*) - count(bill_id) AS bill_id, count(*) - count(line_seq) AS line_seq,
           count(*) - count(customer_id) AS customer_id, count(*) - count(plant) AS plant,
           count(*) - count(brick) AS brick, count(*) - count(item) AS item,
           count(*) - count(family) AS family, count(*) - count(material) AS material,
           count(*) - count(qty) AS qty, count(*) - count(gross) AS gross,
           count(*) - count(loaded_at) AS loaded_at
    FROM ingest_sales_exports
) ON COLUMNS(*) INTO NAME "column" VALUE nulls
