WITH test_orders AS (
    SELECT order_id FROM order_headers
    WHERE order_type IN ('SO', 'PO') AND starts_with(order_number, order_type || '-TEST-')
), test_runs AS (
    SELECT production_order_id FROM production_orders WHERE order_number LIKE 'PROD-TEST-%'
), test_deliveries AS (FROM deliveries SEMI JOIN test_orders USING (order_id))
SELECT 'order_headers' AS table_name, order_id AS row_id FROM test_orders
UNION SELECT 'production_orders', production_order_id FROM test_runs
UNION SELECT 'order_lines', order_line_id FROM order_lines SEMI JOIN test_orders USING (order_id)
UNION SELECT 'deliveries', delivery_id FROM test_deliveries
UNION
SELECT 'stock_movements', movement_id FROM stock_movements
WHERE (ref_type = 'ProductionOrder' AND ref_id IN (FROM test_runs))
   OR (ref_type = 'Shipment'
       AND ref_id IN (SELECT delivery_id FROM test_deliveries WHERE delivery_type = 'SH'))
   OR (ref_type = 'GoodsReceipt'
       AND ref_id IN (SELECT delivery_id FROM test_deliveries WHERE delivery_type = 'GR'))
