WITH documents AS (
    SELECT order_type AS doc_type, branch_id, year(order_date) AS year
    FROM order_headers WHERE order_type IN ('SO', 'PO')
    UNION ALL
    SELECT 'PRO', branch_id, coalesce(year(start_date), 2025) FROM production_orders
    UNION ALL
    SELECT delivery_type, branch_id, year(delivery_date)
    FROM deliveries LEFT JOIN order_headers USING (order_id) WHERE delivery_type IN ('SH', 'GR')
)
SELECT doc_type, branch_id, year::INT AS year,
       concat(doc_type, '-', code, '-', year, '-',
              CASE WHEN code IS NOT NULL AND doc_type IN ('SO', 'PO', 'PRO')
                   THEN printf('%05d', count(*)) END) AS doc_number
FROM documents LEFT JOIN lookups ON lookup_id = branch_id AND kind = 'BRANCH'
GROUP BY doc_type, branch_id, year, code
