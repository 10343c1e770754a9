-- uses: monthly_card_frequency
SELECT customer_id, avg(freq) AS freq FROM monthly_card_frequency GROUP BY customer_id
