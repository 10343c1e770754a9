-- uses: ingest_sales_exports, monthly_card_frequency, mean_monthly_frequency, card_spend_stats, monthly_brick_totals, brick_medians
WITH features AS (
    SELECT f.customer_id, f.freq, coalesce(s.gross_mean, 0) AS gross_mean,
           coalesce(s.gross_median, 0) AS gross_median
    FROM mean_monthly_frequency f
    JOIN card_spend_stats s USING (customer_id)
    WHERE f.customer_id IN (SELECT customer_id FROM brick_medians)
)
SELECT c.cluster AS segment, count(*) AS customers, avg(freq) AS freq,
       avg(gross_mean) AS gross_mean, avg(gross_median) AS gross_median
FROM features JOIN card_clusters c ON features.customer_id = c.smart_card
GROUP BY c.cluster
