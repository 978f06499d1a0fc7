SELECT p.partner_id, p.partner_name, b.code AS branch_code, count(*) AS order_count,
       sum(total_amount) AS revenue,
       (round(10000 * sum(total_amount) / count(*)) / 10000)::DECIMAL(18, 4) AS mean_amount,
       min(order_date)::DATE AS first_order_day, max(order_date)::DATE AS last_order_day,
       DATE '2025-01-01' - max(order_date)::DATE AS recency_days, 'VIP' AS segment
FROM order_headers o
JOIN partners p ON p.partner_id = o.partner_id
LEFT JOIN lookups b ON b.lookup_id = p.branch_id AND b.kind = 'BRANCH'
WHERE o.order_type = 'SO' AND o.status <> 'CANCELLED'
GROUP BY p.partner_id, p.partner_name, b.code
HAVING recency_days <= 90 AND order_count >= 5
