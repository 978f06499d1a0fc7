WITH grid AS (
    SELECT unnest((SELECT list(lookup_id) FROM lookups WHERE kind = 'WAREHOUSE' AND is_active))
               AS warehouse_id, product_id
    FROM products WHERE is_active
)
SELECT warehouse_id, product_id, on_hand_qty, reserved_qty, false AS is_new FROM inventory_balances
UNION ALL
SELECT warehouse_id, product_id, 0, 0, true
FROM grid ANTI JOIN inventory_balances USING (warehouse_id, product_id)
