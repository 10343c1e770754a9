-- uses: card_item_frequency
SELECT item, count(*) AS n_customers FROM card_item_frequency GROUP BY item
