WITH entries AS (
    SELECT *, unnest(delivery_lines) AS entry, generate_subscripts(delivery_lines, 1) AS item_no
    FROM deliveries
    WHERE status = 'POSTED' AND delivery_type IN ('GR', 'SH') AND year(delivery_date) IN (2022, 2023)
), made AS (
    SELECT *, coalesce(end_date, start_date) AS made_at FROM production_orders
    WHERE produced_quantity > 0 AND year(made_at) IN (2022, 2023)
), used AS (
    SELECT *, (produced_quantity::DECIMAL(24, 3) * quantity_per * 100) AS hundredths
    FROM made JOIN bom_lines USING (bom_id)
)
SELECT if(delivery_type = 'GR', 'PURCHASE_RECEIPT', 'SALES_SHIPMENT') AS movement_type,
       delivery_id AS ref_id, item_no, warehouse_id, l.product_id,
       if(delivery_type = 'GR', entry.quantity, 0) AS qty_in,
       if(delivery_type = 'SH', entry.quantity, 0) AS qty_out, delivery_date AS movement_date
FROM entries e JOIN order_lines l ON l.order_id = e.order_id AND l.line_no = entry.order_line_no
WHERE entry.quantity > 0
UNION ALL
SELECT 'PRODUCTION_OUTPUT', production_order_id, 0, target_warehouse_id, product_id,
       produced_quantity, 0, made_at
FROM made
UNION ALL
SELECT 'PRODUCTION_CONSUMPTION', production_order_id, bom_line_id, source_warehouse_id,
       component_product_id, 0,
       if(abs(hundredths % 2) = 0.5, trunc(hundredths), round(hundredths))::BIGINT * 0.01, made_at
FROM used
