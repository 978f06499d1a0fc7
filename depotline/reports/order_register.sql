SELECT o.order_id, o.order_type, o.order_number,
       CASE WHEN contains(o.order_number[4:], '-')
            THEN o.order_number[:3] || split_part(o.order_number[4:], '-', 1) END AS number_prefix,
       o.order_number[4:6] AS branch_short, c.partner_name, o.order_date,
       o.expected_delivery_date, o.status,
       CASE o.status WHEN 'DRAFT' THEN 'Taslak' WHEN 'APPROVED' THEN 'Onaylandı'
            WHEN 'CANCELLED' THEN 'İptal'
            ELSE CASE o.order_type || ' ' || o.status WHEN 'SO RESERVED' THEN 'Rezerveli'
                 WHEN 'SO PARTIALLY_SHIPPED' THEN 'Kısmi Sevk' WHEN 'SO SHIPPED' THEN 'Sevk Edildi'
                 WHEN 'PO PARTIALLY_RECEIVED' THEN 'Kısmi Teslim'
                 WHEN 'PO RECEIVED' THEN 'Teslim Alındı' ELSE o.status END END AS status_label,
       o.total_amount, w.code AS reserved_warehouse_code
FROM order_headers o
JOIN partners c ON c.partner_id = o.partner_id
LEFT JOIN lookups w ON w.lookup_id = o.reserved_warehouse_id AND w.kind = 'WAREHOUSE'
WHERE o.order_type IN ('SO', 'PO')
