WITH all_documents(doc_type, doc_id, old_number, branch_id, dated_at) AS (
    SELECT order_type, order_id, order_number, branch_id, order_date
    FROM order_headers WHERE order_type IN ('SO', 'PO')
    UNION ALL
    SELECT 'PRO', production_order_id, order_number, branch_id,
           coalesce(start_date, TIMESTAMP '2025-01-01')
    FROM production_orders
    UNION ALL
    SELECT delivery_type, delivery_id, delivery_number, branch_id, delivery_date
    FROM deliveries JOIN order_headers USING (order_id) WHERE delivery_type IN ('SH', 'GR')
)
SELECT doc_type, doc_id, old_number,
       row_number() OVER (PARTITION BY doc_type, branch_id, year(dated_at)
                          ORDER BY dated_at, doc_id) AS sequence_no,
       printf('%s-%s-%d-%05d', doc_type, b.code, year(dated_at), sequence_no) AS new_number
FROM all_documents JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
