-- uses: segment_interactions
SELECT segment, count(*) AS rows FROM segment_interactions GROUP BY segment
