-- Every typed version of a product that has an id, before translation.
SELECT clean_id(product_id) AS product_id, clean_name(product_category_name) AS category,
       read_int(product_weight_g) AS product_weight_g, read_int(product_length_cm) AS product_length_cm,
       read_int(product_height_cm) AS product_height_cm, read_int(product_width_cm) AS product_width_cm,
       loaded_at, CAST(loaded_at AS DATE) AS day
FROM product_raw
WHERE product_id IS NOT NULL
