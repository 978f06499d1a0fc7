WITH sales AS (FROM order_headers WHERE order_type = 'SO' AND status <> 'CANCELLED'),
revenues AS (
    SELECT 'CUSTOMER' AS subject, partner_id AS subject_id, sum(total_amount) AS revenue
    FROM sales GROUP BY partner_id
    UNION ALL
    SELECT 'PRODUCT', product_id, coalesce(sum(total_price), 0)
    FROM order_lines JOIN sales USING (order_id) GROUP BY product_id
)
SELECT *, rank() OVER falling AS revenue_rank,
       (round(10000000000 * revenue / nullif(10000 * sum(revenue) OVER whole, 0)) / 10000)
           ::DECIMAL(38, 4) AS share_pct,
       (round(10000000000 * sum(revenue) OVER falling
              / nullif(10000 * sum(revenue) OVER whole, 0)) / 10000)
           ::DECIMAL(38, 4) AS cumulative_pct
FROM revenues
WINDOW whole AS (PARTITION BY subject), falling AS (PARTITION BY subject ORDER BY revenue DESC)
