-- Every raw order with the reason for dropping it, if there is one.
SELECT *, read_time(order_purchase_timestamp) AS bought, read_time(order_delivered_customer_date) AS arrived,
       CASE WHEN order_id IS NULL THEN 'NULL_KEY'
            WHEN order_delivered_customer_date IS NULL OR bought <= arrived THEN NULL
            WHEN bought > arrived THEN 'CHRONOLOGY_VIOLATION'
            ELSE 'CAST_FAILURE' END AS reason
FROM order_raw
