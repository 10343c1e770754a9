-- uses: frequent_itemsets
-- Each class gets an integer code (in code-point order), so an itemset of up
-- to four classes has a BIGINT key: code of its j-th item shifted by 15*j.
-- Lift is symmetric, so each unordered split is tested once (last item on the
-- consequent side) and kept splits are emitted in both directions.
WITH codes AS (
    SELECT item, CAST(row_number() OVER (ORDER BY item) AS BIGINT) AS code
    FROM (SELECT DISTINCT unnest(items) AS item FROM frequent_itemsets)
), numbered AS (
    SELECT row_number() OVER () AS id, * FROM frequent_itemsets
), elements AS (
    SELECT id, unnest(items) AS item, unnest(range(0, size)) AS pos FROM numbered
), coded AS (
    SELECT e.id, list(c.code ORDER BY e.pos) AS cl, sum(c.code << (15 * e.pos)) AS k
    FROM elements e JOIN codes c USING (item)
    GROUP BY e.id
), sets AS (
    SELECT z.segment, z.items, z.size, z.n, z.n_baskets, c.cl, CAST(c.k AS BIGINT) AS k
    FROM numbered z JOIN coded c USING (id)
), splits AS (
    SELECT z.segment, z.n AS n_ac, z.n_baskets,
           list_sum(list_transform(list_filter(z.cl, lambda x, i: ((m.mask >> (i - 1)) & 1) = 1),
                                   lambda x, j: x << (15 * (j - 1)))) AS ka,
           list_sum(list_transform(list_filter(z.cl, lambda x, i: ((m.mask >> (i - 1)) & 1) = 0),
                                   lambda x, j: x << (15 * (j - 1)))) AS kc
    FROM sets z, range(1, CAST(1 << (z.size - 1) AS BIGINT)) AS m(mask)
    WHERE z.size >= 2
), kept AS (
    SELECT s.segment, s.n_ac, s.n_baskets, a.items AS side_a, a.n AS n_sa,
           c.items AS side_c, c.n AS n_sc
    FROM splits s
    JOIN sets a ON a.segment = s.segment AND a.k = s.ka
    JOIN sets c ON c.segment = s.segment AND c.k = s.kc
    WHERE s.n_ac * s.n_baskets >= 5 * a.n * c.n
), directed AS (
    SELECT segment, side_a AS antecedent, side_c AS consequent, n_ac, n_sa AS n_a, n_sc AS n_c,
           n_baskets FROM kept
    UNION ALL
    SELECT segment, side_c, side_a, n_ac, n_sc, n_sa, n_baskets FROM kept
)
SELECT segment, antecedent, consequent, n_ac, n_a, n_c, n_baskets,
       n_ac / n_baskets AS support, n_ac / n_a AS confidence,
       n_ac * n_baskets / (n_a * n_c) AS lift,
       n_ac / n_baskets - (n_a / n_baskets) * (n_c / n_baskets) AS leverage,
       CASE WHEN n_ac = n_a THEN 'Infinity'::DOUBLE
            ELSE (1 - n_c / n_baskets) / (1 - n_ac / n_a) END AS conviction
FROM directed
