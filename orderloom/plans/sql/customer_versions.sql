-- Every cleaned version of a customer that has an id.
SELECT clean_id(customer_id) AS customer_id, clean_id(customer_unique_id) AS customer_unique_id,
       trim(customer_zip_code_prefix, ' ') AS zip_code_prefix, clean_label(customer_city) AS city,
       clean_label(customer_state) AS state, loaded_at
FROM customer_raw
WHERE customer_id IS NOT NULL
