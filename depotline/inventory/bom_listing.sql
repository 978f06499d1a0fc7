SELECT l.bom_line_id, l.bom_id, l.bom_version,
       l.is_active AND NOT EXISTS (FROM bom_lines newer
                                   WHERE newer.product_id = l.product_id AND newer.is_active
                                     AND newer.bom_id > l.bom_id) AS is_current,
       p.sku, p.product_name, l.line_no, c.sku AS component_sku, c.product_name AS component_name,
       u.code AS unit_code, l.quantity_per, l.scrap_rate
FROM bom_lines l
JOIN products p ON p.product_id = l.product_id
JOIN products c ON c.product_id = l.component_product_id
LEFT JOIN lookups u ON u.lookup_id = c.unit_id AND u.kind = 'UNIT'
