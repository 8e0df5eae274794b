SELECT category_name, max(english) AS category_name_english, count(*) AS source_rows FROM category_names GROUP BY ALL
