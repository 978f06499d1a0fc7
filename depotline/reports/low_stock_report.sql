WITH balances AS (
    SELECT * REPLACE (coalesce(on_hand_qty, 0) AS on_hand_qty,
                      coalesce(reserved_qty, 0) AS reserved_qty)
    FROM inventory_balances
)
SELECT i.warehouse_id, i.product_id, b.code AS branch_code, b.name AS branch_name,
       w.name AS warehouse_name, p.sku, p.product_name, k.name AS category_name,
       i.on_hand_qty, i.reserved_qty, i.on_hand_qty - i.reserved_qty AS available_qty,
       p.min_stock_level,
       CASE WHEN i.on_hand_qty <= 0 THEN 'Stok Yok'
            WHEN i.on_hand_qty <= p.min_stock_level THEN 'Kritik' ELSE 'Dusuk' END AS band,
       i.updated_at
FROM balances i
JOIN lookups w ON w.lookup_id = i.warehouse_id AND w.kind = 'WAREHOUSE'
JOIN lookups b ON b.lookup_id = w.parent_id AND b.kind = 'BRANCH'
JOIN products p ON p.product_id = i.product_id
JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
WHERE i.on_hand_qty <= 1.5 * p.min_stock_level
