WITH sold AS (
    SELECT p.product_id, p.product_name, k.name AS category_name,
           (year(o.order_date) - 2022) * 12 + month(o.order_date) AS trend, sum(l.quantity) AS total
    FROM order_lines l
    JOIN order_headers o ON o.order_id = l.order_id
    JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
    JOIN products p ON p.product_id = l.product_id
    JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
    WHERE o.order_type = 'SO' AND o.status <> 'CANCELLED' AND trend BETWEEN 1 AND 36
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT product_id, product_name, category_name, unnest(range(1, 37)) AS trend FROM sold
), demand AS (
    SELECT grid.*, coalesce(total, 0)::DOUBLE AS quantity
    FROM grid LEFT JOIN sold USING (product_id, trend)
)
SELECT product_id, 2022 + (trend - 1) // 12 AS year, (trend - 1) % 12 + 1 AS month, trend, quantity,
       dense_rank() OVER (ORDER BY category_name) - 1 AS category_index,
       dense_rank() OVER (ORDER BY product_name) - 1 AS product_index,
       lag(quantity, 1) OVER past AS lag_1, lag(quantity, 2) OVER past AS lag_2,
       lag(quantity, 3) OVER past AS lag_3, lag(quantity, 6) OVER past AS lag_6,
       lag(quantity, 12) OVER past AS lag_12,
       avg(quantity) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3,
       avg(quantity) OVER (past ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS mean_6,
       avg(quantity) OVER (past ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS mean_12,
       stddev_samp(quantity) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS std_3,
       max(quantity) OVER (past ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS max_3,
       (month <= 3)::INTEGER AS is_q1, (month >= 10)::INTEGER AS is_q4,
       round(sin(radians(30 * month)), 9)::DECIMAL(10, 9)::DOUBLE AS month_sin,
       round(cos(radians(30 * month)), 9)::DECIMAL(10, 9)::DOUBLE AS month_cos
FROM demand
WINDOW past AS (PARTITION BY product_id ORDER BY trend)
QUALIFY trend >= 4
