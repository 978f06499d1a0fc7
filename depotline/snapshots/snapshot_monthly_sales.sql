WITH joined AS (
    SELECT o.*, l.product_id, l.quantity, o.status <> 'CANCELLED' AS is_live,
           row_number() OVER (PARTITION BY o.order_id) = 1 AS is_first
    FROM order_headers o LEFT JOIN order_lines l USING (order_id)
    WHERE o.order_type = 'SO'
)
SELECT year(order_date) AS year, month(order_date) AS month, b.code AS branch_code,
       monthname(order_date) AS month_name, quarter(order_date) AS quarter, b.name AS branch_name,
       count(DISTINCT order_id) AS order_count,
       count(*) FILTER (status = 'SHIPPED') AS shipped_rows,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_rows,
       coalesce(sum(total_amount) FILTER (is_live AND is_first), 0)::DECIMAL(18, 2) AS amount,
       coalesce(sum(total_amount) FILTER (is_live), 0)::DECIMAL(18, 2) AS weighted_amount,
       coalesce(round(10000 * sum(total_amount) FILTER (is_live)
                      / (100 * count(*) FILTER (is_live))) / 100, 0)::DECIMAL(18, 2)
           AS weighted_mean,
       coalesce(sum(quantity) FILTER (is_live), 0)::DECIMAL(18, 2) AS quantity,
       count(DISTINCT partner_id) FILTER (is_live) AS customer_count,
       count(DISTINCT product_id) FILTER (is_live) AS product_count
FROM joined JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
GROUP BY ALL
