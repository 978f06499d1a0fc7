SELECT DISTINCT m.movement_id, o.production_order_id, o.order_number, p.sku,
       m.movement_type, m.movement_date, m.qty_in, m.qty_out
FROM stock_movements m
JOIN production_orders o ON o.production_order_id = m.ref_id AND m.ref_type = 'ProductionOrder'
JOIN products p ON p.product_id = m.product_id
WHERE m.movement_type IN ('PRODUCTION_CONSUMPTION', 'PRODUCTION_OUTPUT')
