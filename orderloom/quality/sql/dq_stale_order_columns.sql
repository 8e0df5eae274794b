WITH compared AS (
    SELECT order_id, newest.batch_date AS processed_date, oldest, newest,
           unnest(['customer_id', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                   'order_estimated_delivery_date']) AS column_name,
           unnest([oldest.customer_id] || CAST([oldest.order_purchase_timestamp, oldest.order_approved_at,
                   oldest.order_delivered_carrier_date, oldest.order_estimated_delivery_date] AS VARCHAR[])) AS kept,
           unnest([newest.customer_id] || CAST([newest.order_purchase_timestamp, newest.order_approved_at,
                   newest.order_delivered_carrier_date, newest.order_estimated_delivery_date] AS VARCHAR[])) AS sent
    FROM first_and_last_order_batches
)
SELECT order_id, column_name,
       CASE WHEN kept IS NULL THEN 'NEVER_FILLED' WHEN sent IS NULL THEN 'WITHDRAWN' ELSE 'OUTDATED' END AS stale_kind,
       processed_date
FROM compared
WHERE kept IS DISTINCT FROM sent
