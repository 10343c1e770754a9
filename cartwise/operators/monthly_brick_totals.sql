-- uses: ingest_sales_exports
SELECT customer_id, year(billing_date) AS year, month(billing_date) AS month, brick,
       coalesce(sum(qty), 0) AS qty, coalesce(sum(gross), 0) AS gross
FROM ingest_sales_exports
WHERE customer_id IS NOT NULL AND billing_date IS NOT NULL AND brick IS NOT NULL
GROUP BY ALL
