SELECT md5(seller_id) AS seller_key, seller_id,
       md5(if(zip_code_prefix IN (SELECT zip_code_prefix FROM stage_geolocation), zip_code_prefix, 'UNKNOWN'))
           AS geography_key
FROM stage_sellers
