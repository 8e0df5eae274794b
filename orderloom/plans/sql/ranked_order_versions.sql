-- The order versions with a place: among any of them, the lowest wins.
SELECT * EXCLUDE (loaded_at), CAST(loaded_at AS DATE) AS batch_date,
       row_number() OVER (ORDER BY order_purchase_timestamp DESC NULLS FIRST, loaded_at DESC, customer_id DESC,
                          order_status DESC, order_approved_at DESC, order_delivered_carrier_date DESC,
                          order_delivered_customer_date DESC, order_estimated_delivery_date DESC) AS place
FROM order_versions
