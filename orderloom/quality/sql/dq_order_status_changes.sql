WITH updates AS (
    SELECT coalesce(kept.order_status, 'UNKNOWN') AS from_status, coalesce(sent.order_status, 'UNKNOWN') AS to_status,
           kept.order_delivered_customer_date IS NOT NULL AND sent.order_delivered_customer_date IS NULL AS erases,
           ['CREATED', 'APPROVED', 'PROCESSING', 'INVOICED', 'SHIPPED', 'DELIVERED'] AS steps
    FROM daily_orders AS sent
    ASOF JOIN daily_orders AS kept ON sent.order_id = kept.order_id AND sent.batch_date > kept.batch_date
)
SELECT from_status, to_status, count(*) AS update_count, count(*) FILTER (erases) AS deliveries_erased,
       coalesce(list_position(steps, to_status) < list_position(steps, from_status), false) AS is_backward
FROM updates
GROUP BY ALL
