-- uses: segment_interactions, purchased_sets, frequent_itemsets, association_rules, pruned_rules
-- small inputs only: every rule is tested against every basket of its segment.
WITH fired AS (
    SELECT p.customer_id, p.segment, r.consequent
    FROM purchased_sets p JOIN pruned_rules r
      ON p.segment = r.segment AND list_has_all(p.items, r.antecedent)
)
SELECT DISTINCT f.customer_id, unnest(f.consequent) AS item, f.segment
FROM fired f
EXCEPT
SELECT customer_id, item, segment FROM segment_interactions WHERE freq > 0
