-- Every cleaned translation, with the day from which it is known.
SELECT clean_name(product_category_name) AS category_name, clean_name(product_category_name_english) AS english,
       CAST(loaded_at AS DATE) AS known_since
FROM category_translation_raw
WHERE product_category_name IS NOT NULL
