WITH fact_keys AS (
    SELECT 'fact_order_items' AS fact_name, key_column, value
    FROM (SELECT CAST(COLUMNS('(customer|seller|product|date)_key') AS VARCHAR)
          FROM (SELECT * FROM fact_order_items UNION ALL BY NAME SELECT NULL AS order_id))
    UNPIVOT INCLUDE NULLS (value FOR key_column IN (*))
    UNION ALL SELECT 'fact_reviews', 'review_date_key', CAST(review_date_key AS VARCHAR) FROM fact_reviews
    UNION ALL SELECT 'fact_reviews', 'review_date_key', NULL
), members AS (
    SELECT 'customer_key' AS kind, customer_key AS member FROM dim_customer
    UNION ALL SELECT 'seller_key', seller_key FROM dim_seller
    UNION ALL SELECT 'product_key', product_key FROM dim_product
    UNION ALL SELECT 'date_key', strftime(full_date, '%Y%m%d') FROM calendar_days
)
SELECT fact_name, key_column, count(value) AS fact_rows,
       count(*) FILTER (value IN (md5('UNKNOWN'), '19000101')) AS placeholder_rows,
       count(value) - count(member) AS unmatched_rows
FROM fact_keys
LEFT JOIN members ON value = member AND ends_with(key_column, kind)
GROUP BY ALL
