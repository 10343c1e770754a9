-- Per export file: distinct lines, rows pasted twice, lines delivered earlier in another file.
WITH rows AS (
    SELECT * FROM bill_lines WHERE calendar_month IS DISTINCT FROM 'Result'
), flagged AS (
    SELECT r.export_file, r.row_no,
           EXISTS (
               SELECT 1 FROM rows e
               WHERE e.bill_number = r.bill_number
                 AND e.line_seq = r.line_seq
                 AND e.export_file <> r.export_file
                 AND (e.loaded_at, e.export_file, e.row_no) < (r.loaded_at, r.export_file, r.row_no)
           ) AS reexported
    FROM rows r
)
SELECT export_file,
       count(DISTINCT row_no) AS lines,
       count(*) - count(DISTINCT row_no) AS repeated,
       count(DISTINCT CASE WHEN reexported THEN row_no END) AS reexported
FROM flagged
GROUP BY export_file
