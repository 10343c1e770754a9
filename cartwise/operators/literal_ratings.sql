-- uses: customer_mean_frequency
SELECT customer_id, item, segment, freq,
       CASE WHEN mean_freq = freq THEN 1 WHEN mean_freq < freq THEN 6 WHEN mean_freq > freq THEN 7 END AS rating
FROM customer_mean_frequency
