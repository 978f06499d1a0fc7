WITH all_orders AS (
    SELECT order_type AS doc_type, status, total_amount
    FROM order_headers WHERE order_type IN ('SO', 'PO')
    UNION ALL BY NAME
    SELECT 'PRO' AS doc_type, status, coalesce(planned_quantity, 0) AS planned,
           coalesce(produced_quantity, 0) AS produced
    FROM production_orders
)
SELECT doc_type, status, count(*) AS order_count,
       (round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY doc_type)) / 10)::DECIMAL(38, 1)
           AS share_pct,
       sum(total_amount) AS amount, sum(planned) AS planned_quantity,
       sum(produced) AS produced_quantity
FROM all_orders GROUP BY doc_type, status
