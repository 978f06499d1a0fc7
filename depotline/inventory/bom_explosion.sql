WITH RECURSIVE edges AS (
    SELECT product_id AS parent, component_product_id AS child, quantity_per::DOUBLE AS amount
    FROM bom_lines WHERE is_active QUALIFY bom_id = max(bom_id) OVER (PARTITION BY product_id)
), reach(root, node) AS (
    SELECT parent, child FROM edges
    UNION
    SELECT root, child FROM reach JOIN edges ON parent = node
), looping AS (
    SELECT root FROM reach WHERE node IN (SELECT node FROM reach WHERE root = node)
), paths(root, node, quantity, depth) AS (
    SELECT parent, child, amount, 1 FROM edges WHERE parent NOT IN (FROM looping)
    UNION ALL
    SELECT root, child, quantity * amount, depth + 1 FROM paths JOIN edges ON parent = node
)
SELECT root AS product_id, node AS component_product_id, sum(quantity) AS quantity,
       min(depth) AS min_depth, max(depth) AS max_depth,
       node NOT IN (SELECT parent FROM edges) AS is_leaf
FROM paths GROUP BY root, node
