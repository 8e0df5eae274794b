SELECT md5(customer_id) AS customer_key, customer_id, customer_unique_id,
       md5(if(zip_code_prefix IN (SELECT zip_code_prefix FROM stage_geolocation), zip_code_prefix, 'UNKNOWN'))
           AS geography_key
FROM stage_customers
