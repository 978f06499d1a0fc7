WITH warehouses AS (FROM lookups WHERE kind = 'WAREHOUSE'),
marked AS (
    SELECT *, is_active
              AND EXISTS (FROM lookups b WHERE b.kind = 'BRANCH' AND b.lookup_id = w.parent_id)
              AND NOT EXISTS (FROM warehouses other
                              WHERE other.is_active AND other.parent_id = w.parent_id
                                AND other.lookup_id < w.lookup_id) AS is_branch_default
    FROM warehouses w
)
SELECT w.code AS warehouse_code, w.name AS warehouse_name, w.is_branch_default,
       count(*) AS product_count, sum(i.on_hand_qty) AS on_hand_qty,
       sum(i.reserved_qty) AS reserved_qty, sum(i.on_hand_qty - i.reserved_qty) AS available_qty
FROM inventory_balances i JOIN marked w ON w.lookup_id = i.warehouse_id
GROUP BY ALL
