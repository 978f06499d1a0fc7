SELECT year(o.order_date) AS year, month(o.order_date) AS month, b.code AS branch_code,
       p.product_id, p.product_name, k.name AS category_name, sum(l.quantity) AS quantity,
       sum(l.total_price) AS revenue, count(DISTINCT o.order_id) AS order_count
FROM order_lines l
JOIN order_headers o ON o.order_id = l.order_id
JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
JOIN products p ON p.product_id = l.product_id
JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
WHERE o.order_type = 'SO' AND o.status <> 'CANCELLED' AND year(o.order_date) BETWEEN 2022 AND 2024
GROUP BY ALL
