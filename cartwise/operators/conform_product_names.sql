-- uses: ingest_sales_exports, ingest_legacy_exports
-- The merged history with one spelling per name and missing names filled in by product.
WITH coded AS (
    SELECT 'current' AS source, c.*, r.material_code
    FROM ingest_sales_exports c
    JOIN (SELECT DISTINCT export_file, row_no, material_code FROM bill_lines) r USING (export_file, row_no)
    UNION ALL BY NAME
    SELECT 'legacy' AS source, l.*, r.material_code
    FROM ingest_legacy_exports l
    JOIN (SELECT DISTINCT source_file AS export_file, row_no, material_code FROM legacy_bill_lines) r
        USING (export_file, row_no)
    WHERE NOT EXISTS (SELECT 1 FROM ingest_sales_exports c
                      WHERE c.bill_id = l.bill_id AND c.line_seq = l.line_seq)
), named AS (
    SELECT source, export_file, row_no, material_code, u.kind,
           nullif(regexp_replace(u.name, '^[\s\x{85}\x{0B}\p{Z}]+|[\s\x{85}\x{0B}\p{Z}]+$', '', 'g'), '') AS name
    FROM coded, unnest([{'kind': 'brick', 'name': brick}, {'kind': 'item', 'name': item},
                        {'kind': 'family', 'name': family}, {'kind': 'material', 'name': material}]) t(u)
), standard AS (
    SELECT kind, lower(name) AS folded, name AS standard
    FROM named WHERE name IS NOT NULL GROUP BY kind, name
    QUALIFY row_number() OVER (PARTITION BY kind, lower(name) ORDER BY count(*) DESC, name) = 1
), spelled AS (
    SELECT n.*, s.standard FROM named n LEFT JOIN standard s ON n.kind = s.kind AND lower(n.name) = s.folded
), usual AS (
    SELECT kind, material_code, standard AS usual
    FROM spelled WHERE standard IS NOT NULL AND material_code IS NOT NULL GROUP BY kind, material_code, standard
    QUALIFY row_number() OVER (PARTITION BY kind, material_code ORDER BY count(*) DESC, standard) = 1
), filled AS (
    SELECT source, export_file, row_no,
           max(coalesce(standard, usual)) FILTER (kind = 'brick') AS brick,
           max(coalesce(standard, usual)) FILTER (kind = 'item') AS item,
           max(coalesce(standard, usual)) FILTER (kind = 'family') AS family,
           max(coalesce(standard, usual)) FILTER (kind = 'material') AS material
    FROM spelled LEFT JOIN usual USING (kind, material_code)
    GROUP BY source, export_file, row_no
)
SELECT c.source, export_file, row_no, calendar_month, billing_date, billed_at, bill_id, line_seq, customer_id,
       plant, f.brick, f.item, f.family, f.material, material_code, qty, gross, loaded_at
FROM coded c JOIN filled f USING (source, export_file, row_no)
