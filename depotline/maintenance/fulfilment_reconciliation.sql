WITH by_lines AS (
    SELECT order_id, product_id, sum(fulfilled_quantity) AS fulfilled FROM order_lines GROUP BY ALL
), by_deliveries AS (
    SELECT l.order_id, l.product_id, sum(entry.quantity) AS delivered
    FROM (SELECT order_id, unnest(delivery_lines) AS entry
          FROM deliveries WHERE status = 'POSTED') d
    JOIN order_lines l ON l.order_id = d.order_id AND l.line_no = entry.order_line_no
    GROUP BY ALL
), by_ledger AS (
    SELECT order_id, product_id, sum(if(delivery_type = 'SH', qty_out, qty_in)) AS moved
    FROM (SELECT DISTINCT * FROM stock_movements) JOIN deliveries ON delivery_id = ref_id
    WHERE (ref_type = 'Shipment' AND delivery_type = 'SH')
       OR (ref_type = 'GoodsReceipt' AND delivery_type = 'GR')
    GROUP BY ALL
)
SELECT order_id, product_id, order_type, status, coalesce(fulfilled, 0) AS line_qty,
       coalesce(delivered, 0) AS delivered_qty, coalesce(moved, 0) AS ledger_qty
FROM by_lines
FULL JOIN by_deliveries USING (order_id, product_id)
FULL JOIN by_ledger USING (order_id, product_id)
JOIN order_headers USING (order_id)
WHERE NOT (line_qty = delivered_qty AND delivered_qty = ledger_qty)
