-- uses: purchased_sets
-- Level-wise: an itemset of k+1 classes is counted from the baskets holding
-- its first k classes (which must be frequent themselves).
WITH nb AS (SELECT segment, count(*) AS n_baskets FROM purchased_sets GROUP BY segment),
b AS (SELECT segment, customer_id, unnest(items) AS item FROM purchased_sets),
f1 AS (SELECT b.segment, [item] AS items, count(*) AS n FROM b JOIN nb USING (segment)
       GROUP BY b.segment, item, nb.n_baskets HAVING count(*) * 100 >= 6 * nb.n_baskets),
b1 AS (SELECT b.* FROM b JOIN f1 ON b.segment = f1.segment AND f1.items = [b.item]),
c2 AS (SELECT x.segment, x.customer_id, [x.item, y.item] AS items FROM b1 x JOIN b1 y
       ON x.segment = y.segment AND x.customer_id = y.customer_id AND y.item > x.item),
f2 AS (SELECT c2.segment, items, count(*) AS n FROM c2 JOIN nb USING (segment)
       GROUP BY c2.segment, items, nb.n_baskets HAVING count(*) * 100 >= 6 * nb.n_baskets),
o2 AS (SELECT c2.* FROM c2 JOIN f2 ON c2.segment = f2.segment AND c2.items = f2.items),
c3 AS (SELECT o.segment, o.customer_id, list_append(o.items, y.item) AS items FROM o2 o JOIN b1 y
       ON o.segment = y.segment AND o.customer_id = y.customer_id AND y.item > o.items[-1]),
f3 AS (SELECT c3.segment, items, count(*) AS n FROM c3 JOIN nb USING (segment)
       GROUP BY c3.segment, items, nb.n_baskets HAVING count(*) * 100 >= 6 * nb.n_baskets),
o3 AS (SELECT c3.* FROM c3 JOIN f3 ON c3.segment = f3.segment AND c3.items = f3.items),
c4 AS (SELECT o.segment, o.customer_id, list_append(o.items, y.item) AS items FROM o3 o JOIN b1 y
       ON o.segment = y.segment AND o.customer_id = y.customer_id AND y.item > o.items[-1]),
f4 AS (SELECT c4.segment, items, count(*) AS n FROM c4 JOIN nb USING (segment)
       GROUP BY c4.segment, items, nb.n_baskets HAVING count(*) * 100 >= 6 * nb.n_baskets),
allsets AS (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3
            UNION ALL SELECT * FROM f4)
SELECT a.segment, a.items, CAST(len(a.items) AS INTEGER) AS size, a.n, nb.n_baskets,
       a.n / nb.n_baskets AS support
FROM allsets a JOIN nb USING (segment)
