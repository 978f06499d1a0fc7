WITH RECURSIVE categories AS (FROM lookups WHERE kind = 'CATEGORY'),
subtree(root, member) AS (
    SELECT lookup_id, lookup_id FROM categories
    UNION
    SELECT root, lookup_id FROM subtree JOIN categories ON parent_id = member
)
SELECT c.lookup_id AS category_id, c.name AS category_name, parent.name AS parent_name,
       count(DISTINCT p.product_id) AS product_count,
       coalesce(sum(i.on_hand_qty) FILTER (member = root), 0) AS own_on_hand,
       coalesce(sum(i.on_hand_qty), 0) AS total_on_hand
FROM categories c
LEFT JOIN categories parent ON parent.lookup_id = c.parent_id
JOIN subtree ON root = c.lookup_id
LEFT JOIN products p ON p.category_id = member
LEFT JOIN inventory_balances i ON i.product_id = p.product_id
GROUP BY ALL
