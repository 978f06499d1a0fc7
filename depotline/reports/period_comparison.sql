WITH months AS (
    SELECT month(order_date) AS month, b.code AS branch_code, monthname(order_date) AS month_name,
           coalesce(sum(total_amount) FILTER (year(order_date) = 2023), 0) AS first_amount,
           coalesce(sum(total_amount) FILTER (year(order_date) = 2024), 0) AS second_amount,
           count(*) FILTER (year(order_date) = 2023) AS first_orders,
           count(*) FILTER (year(order_date) = 2024) AS second_orders
    FROM order_headers JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
    WHERE order_type = 'SO' AND status <> 'CANCELLED' AND year(order_date) IN (2023, 2024)
    GROUP BY ALL
)
SELECT *, (round(10000000 * (second_amount - first_amount) / nullif(10000 * first_amount, 0)) / 10)
              ::DECIMAL(38, 1) AS growth_pct
FROM months
