WITH buyers AS (SELECT * FROM dim_customer JOIN dim_geography USING (geography_key)),
     shops AS (SELECT * FROM dim_seller JOIN dim_geography USING (geography_key))
SELECT md5(order_id || order_item_id) AS order_item_key, order_id, order_item_id,
       md5(coalesce(buyers.customer_id, 'UNKNOWN')) AS customer_key,
       md5(coalesce(shops.seller_id, 'UNKNOWN')) AS seller_key,
       md5(if(product_id IN (SELECT product_id FROM product_versions), product_id, 'UNKNOWN')) AS product_key,
       day_key(bought) AS purchase_date_key, day_key(approved) AS approved_date_key,
       day_key(handed_over) AS delivered_carrier_date_key, day_key(promised) AS estimated_delivery_date_key,
       day_key(arrived) AS delivered_date_key,
       price, freight_value, delivery_days_actual, delivery_days_estimated, is_late,
       if(buyers.geography_key <> shops.geography_key, great_circle_km(shops, buyers), 0) AS avg_distance_km
FROM stage_order_items
JOIN order_steps USING (order_id)
JOIN order_delivery_status USING (order_id)
LEFT JOIN buyers USING (customer_id)
LEFT JOIN shops USING (seller_id)
