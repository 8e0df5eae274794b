-- The staged orders with short names for their five times.
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS bought, order_approved_at AS approved,
       order_delivered_carrier_date AS handed_over, order_delivered_customer_date AS arrived,
       order_estimated_delivery_date AS promised
FROM stage_orders
