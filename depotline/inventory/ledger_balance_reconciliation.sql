WITH ledger AS (
    SELECT warehouse_id, product_id, sum(qty_in) AS came, sum(qty_out) AS went, count(*) AS moves
    FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY ALL
)
SELECT warehouse_id, product_id, coalesce(came, 0) AS total_in, coalesce(went, 0) AS total_out,
       total_in - total_out AS ledger_qty, coalesce(on_hand_qty, 0) AS stored_qty,
       stored_qty - ledger_qty AS difference,
       CASE WHEN updated_at IS NULL THEN 'NO_BALANCE' WHEN moves IS NULL THEN 'NO_MOVEMENTS'
            WHEN difference <> 0 THEN 'DIFFERENT' ELSE 'EQUAL' END AS verdict
FROM ledger FULL JOIN inventory_balances USING (warehouse_id, product_id)
