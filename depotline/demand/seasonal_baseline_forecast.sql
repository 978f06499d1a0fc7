WITH sold AS (
    SELECT p.product_id, (year(o.order_date) - 2022) * 12 + month(o.order_date) AS trend,
           sum(l.quantity) AS total
    FROM order_lines l
    JOIN order_headers o ON o.order_id = l.order_id
    JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
    JOIN products p ON p.product_id = l.product_id
    JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
    WHERE o.order_type = 'SO' AND o.status <> 'CANCELLED' AND trend BETWEEN 1 AND 36
    GROUP BY ALL
), demand AS (
    SELECT product_id, trend, coalesce(total, 0) AS quantity,
           quantity - lag(quantity, 12) OVER (PARTITION BY product_id ORDER BY trend) AS miss
    FROM (SELECT DISTINCT product_id, unnest(range(1, 37)) AS trend FROM sold)
    LEFT JOIN sold USING (product_id, trend)
), past AS (
    SELECT product_id, list(miss ORDER BY miss) AS misses FROM demand WHERE trend > 12 GROUP BY ALL
)
SELECT product_id, trend - 24 AS month, quantity AS forecast,
       greatest(quantity + misses[3], 0) AS lower_bound,
       greatest(quantity + misses[22], 0) AS upper_bound
FROM demand JOIN past USING (product_id) WHERE trend > 24
