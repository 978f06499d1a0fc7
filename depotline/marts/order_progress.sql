SELECT order_id, order_type, order_number, status,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = o.order_id) AS line_count,
       (SELECT coalesce(sum(quantity), 0) FROM order_lines l WHERE l.order_id = o.order_id)
           AS ordered_qty,
       (SELECT coalesce(sum(quantity - coalesce(fulfilled_quantity, 0)), 0) FROM order_lines l
        WHERE l.order_id = o.order_id AND quantity > coalesce(fulfilled_quantity, 0))
           AS outstanding_qty,
       (SELECT count(*) FROM deliveries d WHERE d.order_id = o.order_id AND d.status = 'POSTED')
           AS posted_deliveries,
       (SELECT max(delivery_date) FROM deliveries d
        WHERE d.order_id = o.order_id AND d.status = 'POSTED') AS last_delivery_date
FROM order_headers o
