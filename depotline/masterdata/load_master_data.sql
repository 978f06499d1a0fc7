WITH new_partners AS (
    SELECT DISTINCT partner_name FROM master_feed
    WHERE entity = 'PARTNER' AND trim(partner_name, ' ') <> ''
      AND partner_name NOT IN (SELECT partner_name FROM partners)
), all_partners AS (
    FROM partners UNION ALL BY NAME FROM new_partners
), new_roles AS (
    SELECT partner_id, partner_name, role_type
    FROM master_feed JOIN all_partners USING (partner_name)
    WHERE entity = 'ROLE' AND role_type IS NOT NULL
    EXCEPT
    SELECT partner_id, partner_name, unnest(partner_roles).role_type FROM partners
), new_addresses AS (
    SELECT partner_id, partner_name, address_type, line1, coalesce(postal_code, '')
    FROM master_feed JOIN all_partners USING (partner_name)
    WHERE entity = 'ADDRESS' AND address_type IS NOT NULL AND trim(line1, ' ') <> ''
    EXCEPT
    SELECT partner_id, partner_name, a.address_type, a.line1, coalesce(a.postal_code, '')
    FROM (SELECT *, unnest(addresses) AS a FROM partners)
), new_products AS (
    SELECT DISTINCT sku FROM master_feed
    WHERE entity = 'PRODUCT' AND trim(sku, ' ') <> '' AND trim(product_name, ' ') <> ''
      AND trim(product_type, ' ') <> '' AND sku NOT IN (SELECT sku FROM products)
      AND unit_code IN (SELECT code FROM lookups WHERE kind = 'UNIT')
), new_lines AS (
    SELECT bom_id, line_no
    FROM master_feed JOIN products USING (sku)
    JOIN (SELECT product_id, max(bom_id) AS bom_id FROM bom_lines WHERE is_active GROUP BY ALL)
        USING (product_id)
    WHERE entity = 'BOM_LINE' AND line_no IS NOT NULL AND quantity_per IS NOT NULL
      AND component_sku IN (SELECT sku FROM products UNION FROM new_products)
    EXCEPT
    SELECT bom_id, line_no FROM bom_lines
)
SELECT 'PARTNER' AS entity, count(*) AS added_rows FROM new_partners
UNION ALL SELECT 'ROLE', count(*) FROM new_roles
UNION ALL SELECT 'ADDRESS', count(*) FROM new_addresses
UNION ALL SELECT 'PRODUCT', count(*) FROM new_products
UNION ALL SELECT 'BOM_LINE', count(*) FROM new_lines
