WITH dated(table_name, row_type, y) AS (
    SELECT 'order_headers', order_type, year(order_date) FROM order_headers
    UNION ALL SELECT 'deliveries', delivery_type, year(delivery_date) FROM deliveries
    UNION ALL SELECT 'production_orders', 'PRO', year(start_date) FROM production_orders
    UNION ALL
    SELECT 'stock_movements', movement_type, year(movement_date)
    FROM (SELECT DISTINCT * FROM stock_movements)
)
SELECT table_name, row_type, count(*) FILTER (y = 2022) AS rows_2022,
       count(*) FILTER (y = 2023) AS rows_2023, count(*) FILTER (y = 2024) AS rows_2024,
       count(*) FILTER (y < 2022 OR y > 2024) AS rows_other, count(*) - count(y) AS rows_undated,
       count(*) AS rows_total
FROM dated GROUP BY ALL
