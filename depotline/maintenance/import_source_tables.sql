WITH counts(table_name, rows_read, rows_stored) AS (
    SELECT 'lookups', count(*), count(DISTINCT t) FROM lookups t
    UNION ALL SELECT 'partners', count(*), count(DISTINCT t) FROM partners t
    UNION ALL SELECT 'products', count(*), count(DISTINCT t) FROM products t
    UNION ALL SELECT 'bom_lines', count(*), count(DISTINCT t) FROM bom_lines t
    UNION ALL SELECT 'order_headers', count(*), count(DISTINCT t) FROM order_headers t
    UNION ALL SELECT 'order_lines', count(*), count(DISTINCT t) FROM order_lines t
    UNION ALL SELECT 'deliveries', count(*), count(DISTINCT t) FROM deliveries t
    UNION ALL SELECT 'production_orders', count(*), count(DISTINCT t) FROM production_orders t
    UNION ALL SELECT 'stock_movements', count(*), count(DISTINCT t) FROM stock_movements t
    UNION ALL SELECT 'inventory_balances', count(*), count(DISTINCT t) FROM inventory_balances t
)
SELECT *, rows_read - rows_stored AS rows_repeated FROM counts
