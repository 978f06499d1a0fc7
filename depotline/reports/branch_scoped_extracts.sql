WITH warehouses AS (
    SELECT lookup_id AS warehouse_id, parent_id AS branch_id FROM lookups WHERE kind = 'WAREHOUSE'
), counts AS (
    SELECT code AS branch_code,
           (SELECT count(*) FROM order_headers WHERE branch_id = lookup_id) AS order_headers,
           (SELECT count(*) FROM deliveries JOIN order_headers USING (order_id)
            WHERE branch_id = lookup_id) AS deliveries,
           (SELECT count(*) FROM production_orders WHERE branch_id = lookup_id)
               AS production_orders,
           (SELECT count(DISTINCT movement_id)
            FROM stock_movements JOIN warehouses USING (warehouse_id)
            WHERE branch_id = lookup_id) AS stock_movements,
           (SELECT count(*) FROM inventory_balances JOIN warehouses USING (warehouse_id)
            WHERE branch_id = lookup_id) AS inventory_balances
    FROM lookups WHERE kind = 'BRANCH'
)
SELECT *
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE branch_code) INTO NAME table_name VALUE row_count)
