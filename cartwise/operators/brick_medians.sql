-- uses: monthly_brick_totals
SELECT customer_id, brick, quantile_cont(CAST(qty AS DOUBLE), 0.5) AS qty,
       quantile_cont(CAST(gross AS DOUBLE), 0.5) AS gross
FROM monthly_brick_totals
GROUP BY customer_id, brick
