-- uses: quartile_ratings
SELECT *, CAST(('0x' || substr(md5('cv|' || CAST(customer_id AS VARCHAR) || '|' || item), 1, 8))::BIGINT % 3 AS INTEGER) AS fold
FROM quartile_ratings WHERE rating IS NOT NULL
