SELECT d.delivery_id, d.delivery_type, d.delivery_number, d.delivery_date, d.status,
       CASE WHEN d.delivery_type = 'GR' THEN NULL WHEN d.status = 'DRAFT' THEN 'Taslak'
            WHEN d.status = 'POSTED' THEN 'Gönderildi' WHEN d.status = 'CANCELLED' THEN 'İptal'
            ELSE d.status END AS status_label,
       o.order_number, w.code AS warehouse_code, w.name AS warehouse_name,
       if(d.delivery_type = 'SH', customer.partner_name, NULL) AS customer_name,
       if(d.delivery_type = 'SH', carrier.partner_name, NULL) AS carrier_name
FROM deliveries d
JOIN order_headers o ON o.order_id = d.order_id
JOIN lookups w ON w.lookup_id = d.warehouse_id AND w.kind = 'WAREHOUSE'
LEFT JOIN partners customer ON customer.partner_id = d.customer_partner_id
LEFT JOIN partners carrier ON carrier.partner_id = d.carrier_partner_id
WHERE d.delivery_type = 'GR' OR (d.delivery_type = 'SH' AND customer.partner_id IS NOT NULL)
