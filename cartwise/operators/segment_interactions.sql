-- uses: card_item_frequency
SELECT f.customer_id, f.item, c.cluster AS segment, f.freq
FROM card_item_frequency f JOIN card_clusters c ON f.customer_id = c.smart_card
