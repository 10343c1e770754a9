-- uses: ingest_sales_exports
SELECT 'qty' AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM (SELECT CAST(qty AS DOUBLE) AS x FROM ingest_sales_exports)
UNION ALL
SELECT 'gross', count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25),
       quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
FROM (SELECT CAST(gross AS DOUBLE) AS x FROM ingest_sales_exports)
