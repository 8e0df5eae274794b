-- Every typed version of an order that passes the gates.
SELECT clean_id(order_id) AS order_id, clean_id(customer_id) AS customer_id, clean_label(order_status) AS order_status,
       bought AS order_purchase_timestamp,
       read_time(order_approved_at) AS order_approved_at,
       read_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       arrived AS order_delivered_customer_date,
       read_time(order_estimated_delivery_date) AS order_estimated_delivery_date,
       true AS is_chronologically_valid, loaded_at
FROM judged_orders
WHERE reason IS NULL
