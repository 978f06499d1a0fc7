SELECT o.production_order_id, o.order_number,
       CASE WHEN contains(o.order_number[5:], '-')
            THEN o.order_number[:4] || split_part(o.order_number[5:], '-', 1) END AS number_prefix,
       o.order_number[5:7] AS branch_short,
       o.start_date::DATE AS start_day, o.end_date::DATE AS end_day, o.status,
       CASE o.status WHEN 'DRAFT' THEN 'Taslak' WHEN 'RELEASED' THEN 'Serbest Bırakıldı'
            WHEN 'IN_PROGRESS' THEN 'Devam Ediyor' WHEN 'COMPLETED' THEN 'Tamamlandı'
            WHEN 'CANCELLED' THEN 'İptal' ELSE o.status END AS status_label,
       p.sku, p.product_name, o.planned_quantity, o.produced_quantity,
       o.planned_quantity - o.produced_quantity AS remaining_quantity,
       CASE WHEN o.planned_quantity > 0
            THEN round(1000000 * o.produced_quantity / (1000 * o.planned_quantity)) / 10
            ELSE 0 END::DECIMAL(38, 1) AS completion_pct,
       s.code AS source_warehouse_code, t.code AS target_warehouse_code, r.bom_version
FROM production_orders o
JOIN (SELECT bom_id, max(bom_version) AS bom_version FROM bom_lines GROUP BY bom_id) r
    ON r.bom_id = o.bom_id
JOIN products p ON p.product_id = o.product_id
JOIN lookups s ON s.lookup_id = o.source_warehouse_id AND s.kind = 'WAREHOUSE'
JOIN lookups t ON t.lookup_id = o.target_warehouse_id AND t.kind = 'WAREHOUSE'
