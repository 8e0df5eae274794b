SELECT order_id, oldest.customer_id, newest.order_status, oldest.order_purchase_timestamp, oldest.order_approved_at,
       oldest.order_delivered_carrier_date, newest.order_delivered_customer_date, oldest.order_estimated_delivery_date,
       true AS is_chronologically_valid, oldest.batch_date AS inserted_date, newest.batch_date AS processed_date
FROM first_and_last_order_batches
