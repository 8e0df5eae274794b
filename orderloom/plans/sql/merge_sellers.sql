SELECT DISTINCT ON (seller_id) * EXCLUDE (loaded_at),
       CAST(min(loaded_at) OVER (PARTITION BY seller_id) AS DATE) AS inserted_date,
       CAST(loaded_at AS DATE) AS processed_date
FROM seller_versions
ORDER BY loaded_at DESC, zip_code_prefix DESC, city DESC, state DESC
