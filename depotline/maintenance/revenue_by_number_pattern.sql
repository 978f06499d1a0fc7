SELECT month(order_date) AS month, count(*) AS order_count, sum(total_amount) AS revenue
FROM order_headers
WHERE order_type = 'SO' AND regexp_matches(order_number, '^SO-2024-..-', 's')
GROUP BY ALL
