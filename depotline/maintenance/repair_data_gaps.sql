WITH trial_orders AS (SELECT order_id FROM order_headers WHERE year(order_date) IN (2025, 2026)),
active_products AS (SELECT product_id FROM products WHERE is_active),
active_warehouses AS (SELECT lookup_id FROM lookups WHERE kind = 'WAREHOUSE' AND is_active)
SELECT 'calendar_days' AS step, DATE '2024-01-01' - DATE '2022-01-01' AS row_count
UNION ALL SELECT 'orders_deleted', count(*) FROM trial_orders
UNION ALL
SELECT 'order_lines_deleted', count(*) FROM order_lines WHERE order_id IN (FROM trial_orders)
UNION ALL
SELECT 'deliveries_deleted', count(*) FROM deliveries
WHERE year(delivery_date) IN (2025, 2026) OR order_id IN (FROM trial_orders)
UNION ALL
SELECT 'production_deleted', count(*) FROM production_orders WHERE year(start_date) IN (2025, 2026)
UNION ALL
SELECT 'movements_deleted', count(DISTINCT movement_id) FROM stock_movements
WHERE year(movement_date) IN (2025, 2026)
UNION ALL SELECT 'production_dated', count(*) FROM production_orders WHERE start_date IS NULL
UNION ALL
SELECT 'addresses_added', count(DISTINCT (partner_id, r.role_type))
FROM (SELECT partner_id, unnest(partner_roles) AS r FROM partners
      WHERE coalesce(len(addresses), 0) = 0)
WHERE r.role_type IS NOT NULL
UNION ALL
SELECT 'balances_added',
       (SELECT count(*) FROM active_products) * (SELECT count(*) FROM active_warehouses) - count(*)
FROM inventory_balances
WHERE product_id IN (FROM active_products) AND warehouse_id IN (FROM active_warehouses)
UNION ALL
SELECT 'products_unsold', count(*) FROM active_products
WHERE product_id NOT IN (SELECT product_id FROM order_lines JOIN order_headers USING (order_id)
                         WHERE order_type = 'SO' AND year(order_date) = 2024)
