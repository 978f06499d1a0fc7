SELECT order_id, count(order_line_id) AS line_count, total_amount AS old_total,
       coalesce(sum(round(quantity::DECIMAL(28, 3) * unit_price, 4)), 0) AS new_total,
       old_total <> new_total AS changed
FROM order_headers LEFT JOIN order_lines USING (order_id)
WHERE order_type = 'SO'
GROUP BY order_id, total_amount
