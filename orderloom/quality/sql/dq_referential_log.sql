SELECT 'order_item_stg' AS source_table, 'order_stg' AS target_table, 'order_id' AS violating_key,
       count(*) AS source_rows, count(*) - count(parent.order_id) AS orphan_count
FROM stage_order_items LEFT JOIN stage_orders parent USING (order_id)
UNION ALL
SELECT 'order_item_stg', 'product_stg', 'product_id', count(*), count(*) - count(parent.product_id)
FROM stage_order_items LEFT JOIN stage_products parent USING (product_id)
UNION ALL
SELECT 'order_item_stg', 'seller_stg', 'seller_id', count(*), count(*) - count(parent.seller_id)
FROM stage_order_items LEFT JOIN stage_sellers parent USING (seller_id)
UNION ALL
SELECT 'order_stg', 'customer_stg', 'customer_id', count(*), count(*) - count(parent.customer_id)
FROM stage_orders LEFT JOIN stage_customers parent USING (customer_id)
UNION ALL
SELECT 'payment_stg', 'order_stg', 'order_id', count(*), count(*) - count(parent.order_id)
FROM stage_payments LEFT JOIN stage_orders parent USING (order_id)
UNION ALL
SELECT 'review_stg', 'order_stg', 'order_id', count(*), count(*) - count(parent.order_id)
FROM stage_reviews LEFT JOIN stage_orders parent USING (order_id)
UNION ALL
SELECT 'customer_stg', 'geolocation_stg', 'zip_code_prefix', count(*), count(*) - count(parent.zip_code_prefix)
FROM stage_customers LEFT JOIN stage_geolocation parent USING (zip_code_prefix)
UNION ALL
SELECT 'seller_stg', 'geolocation_stg', 'zip_code_prefix', count(*), count(*) - count(parent.zip_code_prefix)
FROM stage_sellers LEFT JOIN stage_geolocation parent USING (zip_code_prefix)
