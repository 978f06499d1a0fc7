WITH sales AS (
    SELECT b.code AS branch_code, date_trunc('month', order_date) AS first_day,
           sum(total_amount) AS total
    FROM order_headers JOIN lookups b ON b.lookup_id = branch_id AND b.kind = 'BRANCH'
    WHERE order_type = 'SO' AND status <> 'CANCELLED' GROUP BY ALL
), calendar AS (
    SELECT branch_code,
           unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM sales GROUP BY branch_code
), filled AS (
    SELECT branch_code, year(first_day) AS year, month(first_day) AS month,
           coalesce(total, 0) AS amount
    FROM calendar LEFT JOIN sales USING (branch_code, first_day)
)
SELECT *, amount - lag(amount, 1, 0) OVER (PARTITION BY branch_code ORDER BY year, month)
              AS amount_change,
       sum(amount) OVER (PARTITION BY branch_code, year ORDER BY month) AS year_to_date
FROM filled
