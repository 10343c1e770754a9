-- uses: ingest_sales_exports
SELECT customer_id, avg(CAST(gross AS DOUBLE)) AS gross_mean,
       quantile_cont(CAST(gross AS DOUBLE), 0.5) AS gross_median
FROM ingest_sales_exports
WHERE customer_id IS NOT NULL
GROUP BY customer_id
