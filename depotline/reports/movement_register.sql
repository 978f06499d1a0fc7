SELECT m.movement_id, m.movement_date::DATE AS movement_day, year(m.movement_date) AS year,
       monthname(m.movement_date) AS month_name, m.movement_type,
       CASE m.movement_type
            WHEN 'PURCHASE_RECEIPT' THEN 'Satın Alma Girişi'
            WHEN 'SALES_SHIPMENT' THEN 'Satış Çıkışı'
            WHEN 'PRODUCTION_OUTPUT' THEN 'Üretim Çıktısı'
            WHEN 'PRODUCTION_CONSUMPTION' THEN 'Üretim Tüketimi'
            WHEN 'TRANSFER_IN' THEN 'Transfer Girişi' WHEN 'TRANSFER_OUT' THEN 'Transfer Çıkışı'
            WHEN 'ADJUSTMENT_IN' THEN 'Düzeltme Artış' WHEN 'ADJUSTMENT_OUT' THEN 'Düzeltme Azalış'
            ELSE m.movement_type END AS type_label,
       w.code AS warehouse_code, w.name AS warehouse_name, p.sku, p.product_name, p.product_type,
       m.qty_in, m.qty_out, m.qty_in - m.qty_out AS net_qty, m.ref_type, m.ref_id
FROM (SELECT DISTINCT * FROM stock_movements) m
JOIN lookups w ON w.lookup_id = m.warehouse_id AND w.kind = 'WAREHOUSE'
JOIN products p ON p.product_id = m.product_id
