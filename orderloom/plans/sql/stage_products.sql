SELECT DISTINCT ON (product_id) product_id,
       coalesce((SELECT max(english) FROM category_names WHERE category_name = category), 'UNASSIGNED')
           AS category_name_english,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM product_versions
ORDER BY loaded_at DESC, 2 DESC, 3 DESC, 4 DESC, 5 DESC, 6 DESC
