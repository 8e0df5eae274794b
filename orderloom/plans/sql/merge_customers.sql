SELECT DISTINCT ON (customer_id) * EXCLUDE (loaded_at),
       CAST(min(loaded_at) OVER (PARTITION BY customer_id) AS DATE) AS inserted_date,
       CAST(loaded_at AS DATE) AS processed_date
FROM customer_versions
ORDER BY loaded_at DESC, customer_unique_id DESC, zip_code_prefix DESC, city DESC, state DESC
