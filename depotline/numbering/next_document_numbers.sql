WITH all_documents(doc_type, branch_id, year) AS (
    SELECT order_type, branch_id, year(order_date)
    FROM order_headers WHERE order_type IN ('SO', 'PO')
    UNION ALL
    SELECT 'PRO', branch_id, year(coalesce(start_date, created_at)) FROM production_orders
)
SELECT doc_type, code AS branch_code, year, count(*) AS last_sequence_no,
       printf('%s-%s-%d-%05d', doc_type, code, year, count(*) + 1) AS next_number
FROM all_documents JOIN lookups ON lookup_id = branch_id AND kind = 'BRANCH'
GROUP BY doc_type, code, year
