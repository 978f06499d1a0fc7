WITH old_orders AS (SELECT order_id FROM order_headers WHERE year(order_date) IN (2022, 2023)),
counts(table_name, deleted_rows, all_rows) AS (
    SELECT 'order_headers', count(*) FILTER (order_id IN (FROM old_orders)), count(*)
    FROM order_headers
    UNION ALL
    SELECT 'order_lines', count(*) FILTER (order_id IN (FROM old_orders)), count(*) FROM order_lines
    UNION ALL
    SELECT 'deliveries', count(*) FILTER (order_id IN (FROM old_orders)), count(*) FROM deliveries
    UNION ALL
    SELECT 'production_orders', count(*) FILTER (year(start_date) IN (2022, 2023)), count(*)
    FROM production_orders
    UNION ALL
    SELECT 'stock_movements', count(*) FILTER (year(movement_date) IN (2022, 2023)), count(*)
    FROM (SELECT DISTINCT * FROM stock_movements)
)
SELECT table_name, deleted_rows, all_rows - deleted_rows AS kept_rows FROM counts
