SELECT m.movement_id,
       row_number() OVER (ORDER BY m.movement_date DESC, m.movement_id DESC) AS recency_rank,
       m.movement_date, w.code AS warehouse_code, p.product_name, m.movement_type,
       m.qty_in, m.qty_out, m.ref_type, m.note
FROM (SELECT DISTINCT * FROM stock_movements) m
JOIN lookups w ON w.lookup_id = m.warehouse_id AND w.kind = 'WAREHOUSE'
JOIN products p ON p.product_id = m.product_id
QUALIFY recency_rank <= 50
