WITH checked AS (
    SELECT f.*, u.lookup_id AS unit_id,
           CASE WHEN coalesce(trim(sku, ' '), '') = '' OR coalesce(trim(product_name, ' '), '') = ''
                     OR coalesce(trim(product_type, ' '), '') = '' THEN 'BLANK'
                WHEN sku IN (SELECT sku FROM products) THEN 'EXISTS'
                WHEN u.lookup_id IS NULL THEN 'UNKNOWN_UNIT' END AS obstacle
    FROM master_feed f LEFT JOIN lookups u ON u.code = f.unit_code AND u.kind = 'UNIT'
    WHERE entity = 'PRODUCT'
), decided AS (
    SELECT *,
           obstacle IS NULL AND feed_id = min(feed_id) OVER (PARTITION BY sku, obstacle) AS is_new
    FROM checked
)
SELECT feed_id, sku, coalesce(obstacle, if(is_new, 'INSERTED', 'REPEAT')) AS outcome,
       if(is_new, unit_id, NULL) AS unit_id,
       (SELECT min(lookup_id) FROM lookups
        WHERE is_new AND kind = 'CATEGORY' AND name = category_name HAVING count(*) = 1)
           AS category_id,
       CASE WHEN is_new THEN (SELECT coalesce(max(product_id), 0) FROM products)
                             + row_number() OVER (PARTITION BY is_new ORDER BY feed_id)
       END AS new_product_id
FROM decided
