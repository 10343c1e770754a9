-- uses: active_interactions
SELECT *, avg(freq) OVER (PARTITION BY customer_id) AS mean_freq FROM active_interactions
