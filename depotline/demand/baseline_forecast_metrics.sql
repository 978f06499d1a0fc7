WITH sold AS (
    SELECT p.product_id, (year(o.order_date) - 2022) * 12 + month(o.order_date) AS trend,
           sum(l.quantity) AS total
    FROM order_lines l
    JOIN order_headers o ON o.order_id = l.order_id
    JOIN lookups b ON b.lookup_id = o.branch_id AND b.kind = 'BRANCH'
    JOIN products p ON p.product_id = l.product_id
    JOIN lookups k ON k.lookup_id = p.category_id AND k.kind = 'CATEGORY'
    WHERE o.order_type = 'SO' AND o.status <> 'CANCELLED' AND trend BETWEEN 1 AND 36
    GROUP BY ALL
), scored AS (
    SELECT months, now.total::DOUBLE AS actual,
           (now.total - coalesce(past.total, 0))::DOUBLE AS miss
    FROM (SELECT *, unnest([1, 12]) AS months FROM sold WHERE trend > 24 AND total > 0) now
    LEFT JOIN sold past ON past.product_id = now.product_id AND past.trend = now.trend - months
)
SELECT baseline, count(actual) AS scored_rows, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, 1 - avg(miss * miss) / nullif(var_pop(actual), 0) AS r2,
       100 * avg(abs(miss) / actual) AS mape, 100 - mape AS accuracy
FROM (VALUES ('last_month', 1), ('last_year', 12)) baselines(baseline, months)
LEFT JOIN scored USING (months)
GROUP BY baseline
