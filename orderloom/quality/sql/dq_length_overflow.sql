WITH lengths AS (
    SELECT table_name, column_name,
           CASE WHEN ends_with(column_name, '_id') AND column_name <> 'order_item_id' THEN 32
                WHEN ends_with(column_name, 'prefix') THEN 15
                WHEN ends_with(column_name, 'city') OR ends_with(column_name, 'english') THEN 100
                WHEN ends_with(column_name, 'state') THEN 10
                WHEN column_name IN ('order_status', 'payment_type') THEN 20 END AS declared_width,
           length(if(column_name IN ('geolocation_city', 'product_category_name_english'),
                     clean_name(value), trim(value, ' '))) AS size
    FROM raw_cells
)
SELECT table_name, column_name, declared_width, count(*) FILTER (size > declared_width) AS overflow_rows,
       CAST(max(size) AS INTEGER) AS max_length
FROM lengths
WHERE declared_width IS NOT NULL
GROUP BY ALL
