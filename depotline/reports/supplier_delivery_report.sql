WITH purchases AS (
    SELECT o.*, arrival - order_date::DATE AS lead_days,
           arrival - expected_delivery_date::DATE AS delay_days
    FROM order_headers o
    LEFT JOIN (SELECT order_id, min(delivery_date)::DATE AS arrival FROM deliveries
               WHERE delivery_type = 'GR' GROUP BY order_id) USING (order_id)
    WHERE order_type = 'PO' AND status <> 'CANCELLED' AND year(order_date) = 2024
)
SELECT s.partner_name, b.code AS branch_code, count(*) AS order_count,
       (round(10 * sum(lead_days) / count(lead_days)) / 10)::DECIMAL(38, 1) AS mean_lead_days,
       (round(10 * sum(delay_days) / count(delay_days)) / 10)::DECIMAL(38, 1) AS mean_delay_days,
       count(*) FILTER (o.status = 'RECEIVED') AS received_count,
       (round(1000 * count(*) FILTER (o.status = 'RECEIVED') / count(*)) / 10)::DECIMAL(38, 1)
           AS received_pct
FROM purchases o
JOIN partners s ON s.partner_id = o.partner_id
JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
GROUP BY ALL
