WITH branches AS (SELECT lookup_id AS branch_id FROM lookups WHERE kind = 'BRANCH'),
placed AS (
    SELECT *, (date_trunc('month', order_date), branch_id) AS cell
    FROM order_headers JOIN branches USING (branch_id)
)
SELECT 'monthly_sales' AS snapshot, count(DISTINCT cell) AS row_count
FROM placed WHERE order_type = 'SO'
UNION ALL
SELECT 'monthly_purchasing', count(DISTINCT cell) FROM placed WHERE order_type = 'PO'
UNION ALL
SELECT 'monthly_production', count(DISTINCT (date_trunc('month', start_date), branch_id))
FROM production_orders JOIN branches USING (branch_id) WHERE start_date IS NOT NULL
UNION ALL
SELECT 'product_performance', count(DISTINCT (cell, product_id))
FROM placed JOIN order_lines USING (order_id) JOIN products USING (product_id)
JOIN lookups ON lookup_id = category_id AND kind = 'CATEGORY'
WHERE order_type = 'SO' AND status <> 'CANCELLED'
