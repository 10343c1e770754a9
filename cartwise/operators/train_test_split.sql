-- uses: quartile_ratings
SELECT *, ('0x' || substr(md5('0|' || CAST(customer_id AS VARCHAR) || '|' || item), 1, 8))::BIGINT < 1073741824 AS is_test
FROM quartile_ratings WHERE rating IS NOT NULL
