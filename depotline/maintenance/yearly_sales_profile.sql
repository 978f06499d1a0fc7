WITH joined AS (
    SELECT *, row_number() OVER (PARTITION BY order_id) = 1 AS is_first
    FROM order_headers LEFT JOIN order_lines USING (order_id) WHERE order_type = 'SO'
)
SELECT year(order_date) AS year, count(DISTINCT order_id) AS order_count,
       sum(total_amount) FILTER (is_first) AS revenue, count(order_line_id) AS line_count,
       (round(1000 * sum(quantity) / (100 * count(quantity))) / 10)::DECIMAL(38, 1)
           AS mean_quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM joined GROUP BY ALL
