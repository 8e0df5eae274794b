SELECT 'dim_date' AS relation_name, CAST(1200 AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS placeholder_rows,
       CAST(NULL AS DECIMAL(20, 2)) AS amount
UNION ALL SELECT 'dim_geography', count(*), 1, NULL FROM dim_geography
UNION ALL SELECT 'dim_product', count(*), 1, NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), count(*) FILTER (geography_key = md5('UNKNOWN')), NULL FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*), count(*) FILTER (geography_key = md5('UNKNOWN')), NULL FROM dim_seller
UNION ALL SELECT 'fact_reviews', count(*), count(*) FILTER (review_date_key = 19000101), NULL FROM fact_reviews
UNION ALL SELECT 'fact_payments', count(*), 0, money_total(payment_value) FROM fact_payments
UNION ALL
SELECT 'fact_order_items', count(*),
       count(*) FILTER (md5('UNKNOWN') IN (customer_key, seller_key, product_key)
                        OR 19000101 IN (purchase_date_key, approved_date_key, delivered_carrier_date_key,
                                        estimated_delivery_date_key, delivered_date_key)),
       money_total(price)
FROM fact_order_items
