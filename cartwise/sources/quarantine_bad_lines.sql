-- Raw rows rejected at load: malformed sale times and unreadable legacy dates.
SELECT DISTINCT 'bill_lines' AS source_table, export_file AS file, row_no,
       'bad_time' AS reason, billing_time AS raw_value
FROM bill_lines
WHERE calendar_month IS DISTINCT FROM 'Result'
  AND billing_time IS NOT NULL
  AND NOT regexp_full_match(billing_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
UNION ALL
SELECT DISTINCT 'legacy_bill_lines', source_file, row_no, 'bad_date', billing_date
FROM legacy_bill_lines
WHERE NOT coalesce(
        (regexp_full_match(billing_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
         AND try_strptime(billing_date, '%d.%m.%Y') IS NOT NULL)
        OR (regexp_full_match(billing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(billing_date, '%Y-%m-%d') IS NOT NULL), false)
