-- uses: active_interactions
WITH q AS (
    SELECT customer_id, min(freq) AS lo, max(freq) AS hi,
           trunc(quantile_cont(freq, 0.25)) AS q25, trunc(quantile_cont(freq, 0.5)) AS q50,
           trunc(quantile_cont(freq, 0.75)) AS q75
    FROM active_interactions GROUP BY customer_id
)
SELECT a.customer_id, a.item, a.segment, a.freq,
       CASE WHEN a.freq = lo THEN 1
            WHEN a.freq > q25 AND a.freq <= q50 THEN 3
            WHEN a.freq > q50 AND a.freq <= q75 THEN 4
            WHEN a.freq > q75 AND a.freq <= hi THEN 5
            WHEN a.freq > lo AND a.freq <= q25 THEN 2
            WHEN a.freq < lo THEN 6
            WHEN a.freq > hi THEN 7 END AS rating
FROM active_interactions a JOIN q USING (customer_id)
