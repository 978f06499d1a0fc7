SELECT movement_id, warehouse_id, product_id, movement_date,
       coalesce(qty_in, 0) - coalesce(qty_out, 0) AS net_qty,
       sum(net_qty) OVER (PARTITION BY warehouse_id, product_id
                          ORDER BY movement_date, movement_id) AS balance_after
FROM (SELECT DISTINCT * FROM stock_movements)
