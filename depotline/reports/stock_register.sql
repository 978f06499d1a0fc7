SELECT i.warehouse_id, i.product_id, w.code AS warehouse_code, w.name AS warehouse_name,
       p.sku, p.product_name, p.product_type, k.name AS category_name, u.code AS unit_code,
       coalesce(i.on_hand_qty, 0) AS on_hand_qty, coalesce(i.reserved_qty, 0) AS reserved_qty,
       coalesce(i.on_hand_qty, 0) - coalesce(i.reserved_qty, 0) AS available_qty, i.updated_at
FROM inventory_balances i
JOIN lookups w ON w.lookup_id = i.warehouse_id AND w.kind = 'WAREHOUSE'
JOIN products p ON p.product_id = i.product_id
JOIN lookups u ON u.lookup_id = p.unit_id AND u.kind = 'UNIT'
LEFT JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
