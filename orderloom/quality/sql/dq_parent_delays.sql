WITH links (source_table, key_column) AS (VALUES
    ('order_item_stg', 'order_id'), ('order_item_stg', 'product_id'), ('order_item_stg', 'seller_id'),
    ('order_stg', 'customer_id'), ('payment_stg', 'order_id'), ('review_stg', 'order_id'),
    ('customer_stg', 'zip_code_prefix'), ('seller_stg', 'zip_code_prefix')
), uses (source_table, key_column, value, used_at) AS (
    SELECT 'order_item_stg', unnest(['order_id', 'product_id', 'seller_id']), unnest([order_id, product_id, seller_id]),
           loaded_at
    FROM order_item_versions
    UNION ALL SELECT 'order_stg', 'customer_id', customer_id, loaded_at FROM order_versions
    UNION ALL SELECT 'customer_stg', 'zip_code_prefix', zip_code_prefix, loaded_at FROM customer_versions
    UNION ALL SELECT 'seller_stg', 'zip_code_prefix', zip_code_prefix, loaded_at FROM seller_versions
    UNION ALL
    SELECT staging_table, 'order_id', clean_key[if(staging_table = 'review_stg', 2, 1)], loaded_at
    FROM gate_outcomes
    WHERE reason IS NULL AND staging_table IN ('payment_stg', 'review_stg')
), parents (key_column, value, parent_at) AS (
    SELECT if(staging_table = 'geolocation_stg', 'zip_code_prefix', replace(staging_table, '_stg', '_id')),
           clean_key[1], min(loaded_at)
    FROM gate_outcomes
    WHERE reason IS NULL AND len(clean_key) = 1
    GROUP BY ALL
), waits AS (
    SELECT source_table, key_column, value, CAST(min(parent_at) AS DATE) - CAST(min(used_at) AS DATE) AS wait
    FROM uses
    LEFT JOIN parents USING (key_column, value)
    GROUP BY ALL
)
SELECT source_table, key_column, count(value) AS value_count, count(value) FILTER (wait > 0) AS late_parents,
       count(value) FILTER (wait IS NULL) AS missing_parents, avg(wait) FILTER (wait > 0) AS mean_wait_days,
       CAST(max(wait) FILTER (wait > 0) AS INTEGER) AS max_wait_days
FROM links
LEFT JOIN waits USING (source_table, key_column)
GROUP BY ALL
