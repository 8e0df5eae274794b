SELECT DISTINCT ON (order_id, order_item_id) * EXCLUDE (deadline, loaded_at)
FROM order_item_versions
ORDER BY loaded_at DESC, product_id DESC, seller_id DESC, price DESC, freight_value DESC
