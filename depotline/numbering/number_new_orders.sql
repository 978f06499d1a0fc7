WITH all_documents(doc_type, doc_id, branch_id, doc_year, created_at) AS (
    SELECT order_type, order_id, branch_id, year(order_date), created_at
    FROM order_headers WHERE order_type IN ('SO', 'PO')
    UNION ALL
    SELECT 'PRO', production_order_id, branch_id, year(coalesce(start_date, created_at)), created_at
    FROM production_orders
)
SELECT doc_type, doc_id,
       row_number() OVER (PARTITION BY doc_type, branch_id, doc_year ORDER BY created_at, doc_id)
           AS sequence_no,
       printf('%s-%s-%d-%05d', doc_type, b.code, doc_year, sequence_no) AS new_number
FROM all_documents JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
QUALIFY created_at >= TIMESTAMP '2024-07-01'
