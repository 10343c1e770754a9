SELECT count(DISTINCT class_name) AS items, count(DISTINCT family_name) AS families,
       count(DISTINCT material_name) AS materials
FROM bill_lines
