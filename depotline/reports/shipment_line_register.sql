WITH entries AS (
    SELECT *, unnest(delivery_lines) AS entry, generate_subscripts(delivery_lines, 1) AS entry_no
    FROM deliveries WHERE delivery_type = 'SH'
)
SELECT d.delivery_id, d.entry_no, d.delivery_number, d.delivery_date::DATE AS shipment_day,
       d.status,
       CASE d.status WHEN 'DRAFT' THEN 'Taslak' WHEN 'POSTED' THEN 'Gönderildi'
            WHEN 'CANCELLED' THEN 'İptal' ELSE d.status END AS status_label,
       o.order_number, customer.partner_name AS customer_name, carrier.partner_name AS carrier_name,
       w.code AS warehouse_code, p.sku, p.product_name, d.entry.quantity AS quantity
FROM entries d
JOIN order_headers o ON o.order_id = d.order_id
JOIN lookups w ON w.lookup_id = d.warehouse_id AND w.kind = 'WAREHOUSE'
JOIN partners customer ON customer.partner_id = d.customer_partner_id
LEFT JOIN partners carrier ON carrier.partner_id = d.carrier_partner_id
JOIN order_lines l ON l.order_id = d.order_id AND l.line_no = d.entry.order_line_no
JOIN products p ON p.product_id = l.product_id
