-- Per export file: stated totals against the sums of its lines.
WITH stated AS (
    SELECT export_file, sum(sales_qty) AS qty, sum(gross_sales) AS gross
    FROM (SELECT DISTINCT ON (export_file, row_no) * FROM bill_lines WHERE calendar_month = 'Result')
    GROUP BY export_file
), lines AS (
    SELECT export_file,
           coalesce(sum(sales_qty) FILTER (calendar_month IS DISTINCT FROM 'Result'), 0) AS qty,
           coalesce(sum(gross_sales) FILTER (calendar_month IS DISTINCT FROM 'Result'), 0) AS gross
    FROM bill_lines
    GROUP BY export_file
)
SELECT export_file, stated.qty AS stated_qty, lines.qty AS lines_qty,
       stated.gross AS stated_gross, lines.gross AS lines_gross,
       coalesce(stated.qty = lines.qty AND stated.gross = lines.gross, false) AS matches
FROM lines LEFT JOIN stated USING (export_file)
