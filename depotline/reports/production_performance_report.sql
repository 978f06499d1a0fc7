SELECT o.production_order_id, o.order_number,
       o.start_date::DATE AS start_day, o.end_date::DATE AS end_day,
       o.end_date::DATE - o.start_date::DATE AS duration_days,
       year(o.start_date) AS year, month(o.start_date) AS month, o.status,
       b.code AS branch_code, b.name AS branch_name, p.product_name, k.name AS category_name,
       o.planned_quantity, o.produced_quantity,
       o.planned_quantity - o.produced_quantity AS shortfall,
       CASE WHEN o.planned_quantity > 0
            THEN round(1000000 * o.produced_quantity / (1000 * o.planned_quantity)) / 10
            ELSE 0 END::DECIMAL(38, 1) AS completion_pct
FROM production_orders o
JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
JOIN products p ON p.product_id = o.product_id
JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
WHERE o.start_date::DATE BETWEEN '2024-01-01' AND '2024-12-31'
