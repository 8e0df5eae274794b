-- Every cleaned version of a seller that has an id.
SELECT clean_id(seller_id) AS seller_id, trim(seller_zip_code_prefix, ' ') AS zip_code_prefix,
       clean_label(seller_city) AS city, clean_label(seller_state) AS state, loaded_at
FROM seller_raw
WHERE seller_id IS NOT NULL
