WITH RECURSIVE edges AS (
    SELECT product_id AS parent, component_product_id AS child
    FROM bom_lines WHERE is_active QUALIFY bom_id = max(bom_id) OVER (PARTITION BY product_id)
), reach(root, node) AS (
    SELECT parent, child FROM edges
    UNION
    SELECT root, child FROM reach JOIN edges ON parent = node
), looping AS (
    SELECT DISTINCT root FROM reach WHERE node IN (SELECT node FROM reach WHERE root = node)
), paths(root, node, depth) AS (
    SELECT parent, child, 1 FROM edges WHERE parent NOT IN (FROM looping)
    UNION
    SELECT root, child, depth + 1 FROM paths JOIN edges ON parent = node
)
SELECT root AS product_id, max(depth) AS levels, false AS has_loop FROM paths GROUP BY root
UNION ALL
SELECT root, NULL, true FROM looping
