SELECT order_id,
       row_number() OVER (PARTITION BY order_type, branch_id, year(order_date)
                          ORDER BY created_at, order_id) AS sequence_no,
       printf('%s-%s-%d-%05d', order_type, b.code, year(order_date), sequence_no) AS new_number
FROM order_headers JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
WHERE order_type IN ('SO', 'PO')
