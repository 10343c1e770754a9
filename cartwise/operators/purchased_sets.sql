-- uses: segment_interactions
SELECT segment, customer_id,
       coalesce(list_sort(list(DISTINCT item) FILTER (WHERE freq > 0)), []) AS items
FROM segment_interactions
GROUP BY segment, customer_id
