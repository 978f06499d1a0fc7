SELECT l.order_line_id, o.order_number, o.order_date::DATE AS order_day,
       year(o.order_date) AS year, month(o.order_date) AS month,
       b.code AS branch_code, b.name AS branch_name, c.partner_name, p.product_name,
       k.name AS category_name, l.quantity, l.unit_price, l.total_price, o.total_amount, o.status
FROM order_lines l
JOIN order_headers o ON o.order_id = l.order_id
JOIN partners c ON c.partner_id = o.partner_id
JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
JOIN products p ON p.product_id = l.product_id
JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
WHERE o.order_type = 'SO' AND o.status <> 'CANCELLED' AND b.code = 'VEL-001'
  AND o.order_date::DATE BETWEEN '2024-01-01' AND '2024-12-31'
