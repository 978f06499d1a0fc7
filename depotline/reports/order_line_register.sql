SELECT l.order_line_id, o.order_type, o.order_number, o.order_date::DATE AS order_day, o.status,
       c.partner_name, o.total_amount, l.line_no, p.sku, p.product_name,
       l.quantity, l.fulfilled_quantity,
       l.quantity - if(o.order_type = 'SO', coalesce(l.fulfilled_quantity, 0), l.fulfilled_quantity)
           AS remaining_quantity,
       l.unit_price, l.total_price, w.code AS reserved_warehouse_code
FROM order_lines l
JOIN order_headers o ON o.order_id = l.order_id AND o.order_type IN ('SO', 'PO')
JOIN partners c ON c.partner_id = o.partner_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN lookups w ON w.lookup_id = o.reserved_warehouse_id AND w.kind = 'WAREHOUSE'
