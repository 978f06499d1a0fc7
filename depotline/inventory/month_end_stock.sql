WITH movements AS (
    SELECT DISTINCT movement_id, warehouse_id, product_id,
           date_trunc('month', movement_date) AS moved_in,
           coalesce(qty_in, 0) AS came, coalesce(qty_out, 0) AS went
    FROM stock_movements
), counted_in AS (
    SELECT *, unnest(generate_series(greatest(moved_in, TIMESTAMP '2022-01-01'),
                                     TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS first_day
    FROM movements
)
SELECT warehouse_id, product_id, year(first_day) AS year, month(first_day) AS month,
       sum(if(moved_in < first_day, came - went, 0)) AS opening_qty,
       sum(if(moved_in = first_day, came, 0)) AS qty_in,
       sum(if(moved_in = first_day, went, 0)) AS qty_out,
       sum(came - went) AS closing_qty
FROM counted_in GROUP BY ALL
