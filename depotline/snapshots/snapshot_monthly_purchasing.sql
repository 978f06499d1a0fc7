WITH purchases AS (
    SELECT *, (SELECT min(delivery_date) FROM deliveries d
               WHERE d.order_id = o.order_id AND d.delivery_type = 'GR')::DATE
              - order_date::DATE AS lead_days
    FROM order_headers o WHERE order_type = 'PO'
)
SELECT year(order_date) AS year, month(order_date) AS month, b.code AS branch_code,
       monthname(order_date) AS month_name, quarter(order_date) AS quarter, b.name AS branch_name,
       count(*) AS order_count,
       count(*) FILTER (status = 'RECEIVED') AS received_count,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
       coalesce(sum(total_amount) FILTER (status <> 'CANCELLED'), 0)::DECIMAL(18, 2) AS amount,
       (round(10 * sum(lead_days) / count(lead_days)) / 10)::DECIMAL(38, 1) AS mean_lead_days,
       count(DISTINCT partner_id) FILTER (status <> 'CANCELLED') AS supplier_count
FROM purchases JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
GROUP BY ALL
