-- uses: card_item_frequency
WITH cards AS (SELECT customer_id FROM card_item_frequency GROUP BY 1 HAVING count(*) > 50),
     items AS (SELECT item FROM card_item_frequency GROUP BY 1 HAVING count(*) > 200)
SELECT f.customer_id, f.item, c.cluster AS segment, f.freq
FROM card_item_frequency f
JOIN card_clusters c ON f.customer_id = c.smart_card
WHERE f.customer_id IN (SELECT customer_id FROM cards) AND f.item IN (SELECT item FROM items)
