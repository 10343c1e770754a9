-- uses: quartile_ratings
SELECT segment, count(*) AS rows, count(*) FILTER (WHERE rating IS NULL) AS unrated
FROM quartile_ratings GROUP BY segment
