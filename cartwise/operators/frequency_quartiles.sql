-- uses: active_interactions
SELECT customer_id, min(freq) AS lo,
       CAST(trunc(quantile_cont(freq, 0.25)) AS INTEGER) AS q25,
       CAST(trunc(quantile_cont(freq, 0.5)) AS INTEGER) AS q50,
       CAST(trunc(quantile_cont(freq, 0.75)) AS INTEGER) AS q75, max(freq) AS hi
FROM active_interactions GROUP BY customer_id
