WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(order_date)), 1, 1),
                                  make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY)) AS d
    FROM order_headers
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS calendar_day, year(d) AS year,
       quarter(d) AS quarter, month(d) AS month,
       ['Ocak', 'Subat', 'Mart', 'Nisan', 'Mayis', 'Haziran',
        'Temmuz', 'Agustos', 'Eylul', 'Ekim', 'Kasim', 'Aralik'][month(d)] AS month_name,
       week(d) AS iso_week, isodow(d) AS weekday_no,
       ['Pazartesi', 'Sali', 'Carsamba', 'Persembe', 'Cuma', 'Cumartesi', 'Pazar'][isodow(d)]
           AS day_name,
       isodow(d) <= 5 AS is_weekday
FROM days
