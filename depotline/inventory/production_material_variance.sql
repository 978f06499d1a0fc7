WITH exact AS (
    SELECT production_order_id, component_product_id,
           quantity_per::DECIMAL(28, 6) * produced_quantity AS need
    FROM production_orders JOIN bom_lines USING (bom_id) WHERE produced_quantity > 0
), required AS (
    SELECT production_order_id, component_product_id,
           sum(round(need, 2) - if(abs(need) * 100 % 2 = 0.5, sign(need) * 0.01, 0)) AS required
    FROM exact GROUP BY ALL
), consumed AS (
    SELECT ref_id AS production_order_id, product_id AS component_product_id,
           sum(qty_out) AS consumed
    FROM (SELECT DISTINCT * FROM stock_movements)
    WHERE movement_type = 'PRODUCTION_CONSUMPTION' AND ref_type = 'ProductionOrder'
      AND ref_id IN (SELECT production_order_id FROM production_orders)
    GROUP BY ALL
)
SELECT production_order_id, component_product_id,
       coalesce(required, 0)::DECIMAL(38, 3) AS required_qty, coalesce(consumed, 0) AS consumed_qty,
       consumed_qty - required_qty AS variance_qty
FROM required FULL JOIN consumed USING (production_order_id, component_product_id)
