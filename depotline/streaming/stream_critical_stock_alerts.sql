WITH levels AS (
    SELECT movement_id, warehouse_id, product_id, movement_date,
           sum(coalesce(qty_in, 0) - coalesce(qty_out, 0))
               OVER (PARTITION BY warehouse_id, product_id ORDER BY movement_id) AS on_hand_qty,
           CASE WHEN on_hand_qty <= 0 THEN 2 WHEN on_hand_qty <= min_stock_level THEN 1
                ELSE 0 END AS level
    FROM (SELECT DISTINCT * FROM stock_movements) JOIN products USING (product_id)
)
SELECT * EXCLUDE (level), if(level = 2, 'Stok Yok', 'Kritik') AS band
FROM levels
QUALIFY level > lag(level, 1, 2) OVER (PARTITION BY warehouse_id, product_id ORDER BY movement_id)
