-- uses: segment_interactions
SELECT customer_id, item, segment,
       CASE WHEN freq >= 1 THEN 1 WHEN freq <= 0 THEN 0 END AS bought
FROM segment_interactions
