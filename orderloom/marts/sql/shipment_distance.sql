SELECT order_id, order_item_id, seller_id, coalesce(seller.state, 'UNKNOWN') AS seller_state,
       coalesce(customer.state, 'UNKNOWN') AS customer_state, freight_value,
       if(origin.zip_code_prefix = destination.zip_code_prefix, 0, great_circle_km(origin, destination)) AS distance_km
FROM stage_order_items
JOIN order_steps USING (order_id)
LEFT JOIN stage_sellers seller USING (seller_id)
LEFT JOIN stage_customers customer USING (customer_id)
LEFT JOIN stage_geolocation origin ON origin.zip_code_prefix = seller.zip_code_prefix
LEFT JOIN stage_geolocation destination ON destination.zip_code_prefix = customer.zip_code_prefix
