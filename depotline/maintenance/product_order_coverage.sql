WITH counted AS (
    SELECT p.product_id, p.sku, p.product_name, p.product_type, k.name AS category_name,
           u.code AS unit_code, p.is_active,
           (SELECT count(DISTINCT order_id) FROM order_lines l JOIN order_headers USING (order_id)
            WHERE l.product_id = p.product_id AND order_type = 'SO' AND year(order_date) = 2024)
               AS order_count
    FROM products p
    LEFT JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
    LEFT JOIN lookups u ON u.lookup_id = p.unit_id AND u.kind = 'UNIT'
)
SELECT *, is_active AND order_count = 0 AS unsold FROM counted
