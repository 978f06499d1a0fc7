SELECT 'DUPLICATE_NUMBER' AS finding, order_id AS row_id FROM order_headers
QUALIFY count(*) OVER (PARTITION BY order_type, order_number) > 1
UNION
SELECT 'TOTAL_MISMATCH', order_id FROM order_headers LEFT JOIN order_lines USING (order_id)
GROUP BY order_id, total_amount HAVING abs(total_amount - coalesce(sum(total_price), 0)) > 0.01
UNION
SELECT 'NO_BRANCH', order_id FROM order_headers
WHERE NOT EXISTS (FROM lookups WHERE kind = 'BRANCH' AND lookup_id = branch_id)
UNION SELECT 'NO_PARTNER', order_id FROM order_headers ANTI JOIN partners USING (partner_id)
UNION SELECT 'ORPHAN_LINE', order_line_id FROM order_lines ANTI JOIN order_headers USING (order_id)
UNION SELECT 'ORPHAN_LINE', order_line_id FROM order_lines ANTI JOIN products USING (product_id)
UNION SELECT 'ORPHAN_DELIVERY', delivery_id FROM deliveries ANTI JOIN order_headers USING (order_id)
UNION
SELECT 'WRONG_CUSTOMER', delivery_id FROM deliveries JOIN order_headers USING (order_id)
WHERE delivery_type = 'SH' AND customer_partner_id IS DISTINCT FROM partner_id
UNION
SELECT 'ORPHAN_MOVEMENT', movement_id FROM stock_movements
WHERE (ref_type = 'Shipment'
       AND NOT EXISTS (FROM deliveries WHERE delivery_type = 'SH' AND delivery_id = ref_id))
   OR (ref_type = 'GoodsReceipt'
       AND NOT EXISTS (FROM deliveries WHERE delivery_type = 'GR' AND delivery_id = ref_id))
   OR (ref_type = 'ProductionOrder'
       AND NOT EXISTS (FROM production_orders WHERE production_order_id = ref_id))
