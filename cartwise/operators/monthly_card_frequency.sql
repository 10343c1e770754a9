-- uses: ingest_sales_exports
SELECT customer_id, year(billing_date) AS year, month(billing_date) AS month, count(*) AS freq
FROM ingest_sales_exports
WHERE customer_id IS NOT NULL AND billing_date IS NOT NULL
GROUP BY ALL
