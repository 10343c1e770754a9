-- uses: association_rules
SELECT * FROM association_rules
WHERE n_a < n_c OR (n_a = n_c AND antecedent < consequent)
