-- uses: ingest_sales_exports
SELECT year(billing_date) AS year, month(billing_date) AS month,
       CAST((12 * year(loaded_at) + month(loaded_at)) - (12 * year(billing_date) + month(billing_date)) - 1 AS INTEGER) AS lag_months,
       count(*) AS lines
FROM ingest_sales_exports
WHERE billing_date IS NOT NULL
GROUP BY ALL
