WITH by_category AS (
    SELECT *, unnest([category_name_english, 'all']) AS category
    FROM fact_order_items
    JOIN dim_product USING (product_key)
    LEFT JOIN calendar_days ON purchase_date_key = day_key(full_date)
), by_period AS (
    SELECT *, unnest(['all', strftime(full_date, '%Y'), strftime(full_date, '%Y-Q') || quarter(full_date),
                      strftime(full_date, '%Y-%m')]) AS period
    FROM by_category
)
SELECT period, category, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       money_total(price) AS price_total, money_total(freight_value) AS freight_total, avg(is_late) AS late_rate
FROM by_period
WHERE period IS NOT NULL
GROUP BY ALL
