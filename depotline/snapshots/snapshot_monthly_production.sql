WITH runs AS (
    SELECT *, CASE WHEN planned_quantity > 0
                   THEN round(1e8 * (1000 * produced_quantity) / (1000 * planned_quantity))
              END AS millionths_of_pct
    FROM production_orders WHERE start_date IS NOT NULL
)
SELECT year(start_date) AS year, month(start_date) AS month, b.code AS branch_code,
       monthname(start_date) AS month_name, quarter(start_date) AS quarter, b.name AS branch_name,
       count(*) AS order_count,
       count(*) FILTER (status = 'COMPLETED') AS completed_count,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
       sum(planned_quantity)::DECIMAL(18, 2) AS planned_quantity,
       sum(produced_quantity)::DECIMAL(18, 2) AS produced_quantity,
       (round(sum(millionths_of_pct) / (1e5 * count(millionths_of_pct))) / 10)::DECIMAL(38, 1)
           AS mean_completion_pct
FROM runs JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
GROUP BY ALL
