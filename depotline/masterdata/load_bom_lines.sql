WITH resolved AS (
    SELECT f.feed_id, f.line_no, f.quantity_per, p.product_id,
           c.product_id AS component_product_id,
           (SELECT max(bom_id) FROM bom_lines l WHERE l.is_active AND l.product_id = p.product_id)
               AS bom_id
    FROM master_feed f
    LEFT JOIN products p ON p.sku = f.sku
    LEFT JOIN products c ON c.sku = f.component_sku
    WHERE f.entity = 'BOM_LINE'
), checked AS (
    SELECT *, CASE WHEN line_no IS NULL OR quantity_per IS NULL THEN 'INCOMPLETE'
                   WHEN product_id IS NULL THEN 'UNKNOWN_PRODUCT'
                   WHEN bom_id IS NULL THEN 'NO_RECIPE'
                   WHEN component_product_id IS NULL THEN 'UNKNOWN_COMPONENT'
                   WHEN EXISTS (FROM bom_lines l
                                WHERE l.bom_id = r.bom_id AND l.line_no = r.line_no)
                   THEN 'EXISTS' END AS obstacle
    FROM resolved r
)
SELECT feed_id,
       coalesce(obstacle, if(feed_id = min(feed_id) OVER (PARTITION BY bom_id, line_no, obstacle),
                             'INSERTED', 'REPEAT')) AS outcome,
       bom_id, component_product_id
FROM checked
