SELECT warehouse_id, product_id, coalesce(sum(qty_in), 0) AS total_in,
       coalesce(sum(qty_out), 0) AS total_out, total_in - total_out AS on_hand_qty,
       count(*) AS movement_count, max(movement_date) AS last_movement_date
FROM (SELECT DISTINCT * FROM stock_movements)
GROUP BY warehouse_id, product_id
