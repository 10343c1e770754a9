-- uses: quartile_ratings
WITH catalogue AS (SELECT DISTINCT item FROM quartile_ratings),
     customers AS (SELECT DISTINCT customer_id, segment FROM quartile_ratings)
SELECT c.customer_id, c.segment, k.item
FROM customers c, catalogue k
WHERE NOT EXISTS (SELECT 1 FROM quartile_ratings q
                  WHERE q.customer_id = c.customer_id AND q.item = k.item)
