SELECT (SELECT count(*) FROM order_headers WHERE order_type = 'PO' AND status = 'APPROVED')
           AS pending_purchase_orders,
       (SELECT count(*) FROM order_headers
        WHERE order_type = 'SO' AND status NOT IN ('SHIPPED', 'CANCELLED'))
           AS unfinished_sales_orders,
       (SELECT count(*) FROM production_orders WHERE status = 'IN_PROGRESS')
           AS running_production_orders,
       (SELECT count(DISTINCT product_id) FROM inventory_balances WHERE on_hand_qty > 0)
           AS stocked_products,
       (SELECT coalesce(sum(on_hand_qty), 0) FROM inventory_balances) AS total_on_hand,
       (SELECT count(*) FROM partners WHERE is_active) AS active_partners,
       (SELECT count(*) FROM products WHERE is_active) AS active_products
