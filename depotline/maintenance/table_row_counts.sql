SELECT 'lookups' AS table_name, count(*) AS row_count FROM lookups
UNION ALL SELECT 'partners', count(*) FROM partners
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'bom_lines', count(*) FROM bom_lines
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'production_orders', count(*) FROM production_orders
UNION ALL SELECT 'stock_movements', count(*) FROM stock_movements
UNION ALL SELECT 'inventory_balances', count(*) FROM inventory_balances
