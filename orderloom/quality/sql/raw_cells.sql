-- One row per raw value, and for every column one more without a source file, so that empty tables show too.
WITH padding AS (SELECT NULL AS source_file)
SELECT 'order_raw' AS table_name, * FROM (FROM order_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'order_item_raw', * FROM (FROM order_item_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'order_payment_raw', * FROM (FROM order_payment_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'order_review_raw', * FROM (FROM order_review_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'customer_raw', * FROM (FROM customer_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'seller_raw', * FROM (FROM seller_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'product_raw', * FROM (FROM product_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'geolocation_raw', * FROM (FROM geolocation_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
UNION ALL
SELECT 'category_translation_raw', * FROM (FROM category_translation_raw UNION ALL BY NAME FROM padding)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (loaded_at, source_file)))
