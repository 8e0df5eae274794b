SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%b') AS month_name,
       CAST(isodow(full_date) % 7 AS INTEGER) AS day_of_week, isodow(full_date) > 5 AS is_weekend,
       count(DISTINCT full_date) AS day_count, count(order_id) AS order_count, money_total(order_value) AS order_value,
       count(order_id) / count(DISTINCT full_date) AS orders_per_day
FROM (
    SELECT CAST(unnest(generate_series(least(min(CAST(purchased_at AS DATE)), DATE '2016-01-01'),
                                       greatest(max(CAST(purchased_at AS DATE)), DATE '2019-04-14'),
                                       INTERVAL 1 DAY)) AS DATE) AS full_date
    FROM order_summary
)
LEFT JOIN order_summary ON CAST(purchased_at AS DATE) = full_date
GROUP BY ALL
