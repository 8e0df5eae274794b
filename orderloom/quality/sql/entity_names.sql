-- Each raw table with the staging table that it feeds.
SELECT * FROM (VALUES
    ('geolocation_raw', 'geolocation_stg'), ('order_raw', 'order_stg'), ('order_item_raw', 'order_item_stg'),
    ('customer_raw', 'customer_stg'), ('seller_raw', 'seller_stg'), ('product_raw', 'product_stg'),
    ('order_payment_raw', 'payment_stg'), ('order_review_raw', 'review_stg')
) AS entities (table_name, staging_table)
