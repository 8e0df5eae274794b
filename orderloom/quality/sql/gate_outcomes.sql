-- Every raw row of the eight entities with its raw key, its cleaned key and the reason for dropping it, if any.
SELECT 'geolocation_raw' AS table_name, 'geolocation_stg' AS staging_table, reason, raw_key AS key_1,
       CAST(NULL AS VARCHAR) AS key_2, [zip_code_prefix] AS clean_key, loaded_at, source_file
FROM judged_points
UNION ALL
SELECT 'order_raw', 'order_stg', reason, order_id, NULL, [clean_id(order_id)], loaded_at, source_file FROM judged_orders
UNION ALL
SELECT 'order_item_raw', 'order_item_stg',
       CASE WHEN order_id || order_item_id IS NULL THEN 'NULL_KEY' WHEN number IS NULL THEN 'KEY_CAST_FAILURE' END,
       order_id, order_item_id, [clean_id(order_id), CAST(number AS VARCHAR)], loaded_at, source_file
FROM (SELECT *, read_int(order_item_id) AS number FROM order_item_raw)
UNION ALL
SELECT 'order_payment_raw', 'payment_stg',
       CASE WHEN order_id || payment_sequential IS NULL THEN 'NULL_KEY' WHEN number IS NULL THEN 'KEY_CAST_FAILURE' END,
       order_id, payment_sequential, [clean_id(order_id), CAST(number AS VARCHAR)], loaded_at, source_file
FROM (SELECT *, read_int(payment_sequential) AS number FROM order_payment_raw)
UNION ALL
SELECT 'order_review_raw', 'review_stg', if(review_id || order_id IS NULL, 'NULL_KEY', NULL), review_id, order_id,
       [clean_id(review_id), clean_id(order_id)], loaded_at, source_file
FROM order_review_raw
UNION ALL
SELECT entity || '_raw', entity || '_stg', if(id IS NULL, 'NULL_KEY', NULL), id, NULL, [clean_id(id)],
       loaded_at, source_file
FROM (SELECT 'customer' AS entity, customer_id AS id, loaded_at, source_file FROM customer_raw
      UNION ALL SELECT 'seller', seller_id, loaded_at, source_file FROM seller_raw
      UNION ALL SELECT 'product', product_id, loaded_at, source_file FROM product_raw)
