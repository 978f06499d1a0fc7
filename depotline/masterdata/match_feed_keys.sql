-- DuckDB can only compose, which tells the same texts apart as decomposing does.
WITH stored AS (
    SELECT 'partner_name' AS field, partner_id AS id, partner_name AS text FROM partners
    UNION ALL SELECT 'sku', product_id, sku FROM products
    UNION ALL SELECT 'component_sku', product_id, sku FROM products
    UNION ALL SELECT 'unit_code', lookup_id, code FROM lookups WHERE kind = 'UNIT'
    UNION ALL SELECT 'category_name', lookup_id, name FROM lookups WHERE kind = 'CATEGORY'
    UNION ALL SELECT lower(kind), lookup_id, name FROM lookups
              WHERE kind IN ('CITY', 'TOWN', 'DISTRICT')
), fed AS (
    SELECT feed_id, field, text
    FROM master_feed
    UNPIVOT (text FOR field IN (
        partner_name, sku, component_sku, unit_code, category_name, city, town, district))
    WHERE trim(text, ' ') <> ''
), spellings AS (
    SELECT DISTINCT text,
           nfc_normalize(regexp_replace(lower(rtrim(text, ' ')), 'ı|i\x{0307}', 'i', 'g')) AS plain
    FROM (SELECT text FROM stored UNION ALL SELECT text FROM fed)
)
SELECT feed_id, field, f.text AS feed_value, count(*) AS match_count,
       min(id) AS stored_id, arg_min(s.text, id) AS stored_value
FROM (fed ANTI JOIN stored USING (field, text) JOIN spellings USING (text)) f
JOIN (stored JOIN spellings USING (text)) s USING (field, plain)
GROUP BY ALL
