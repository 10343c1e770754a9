-- uses: card_item_frequency
SELECT customer_id, count(*) AS n_items FROM card_item_frequency GROUP BY customer_id
