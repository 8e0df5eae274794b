WITH parcels AS (
    SELECT unnest([coalesce(state, 'UNKNOWN'), 'all']) AS state, is_late, delivery_days_estimated,
           CAST(date_diff('day', CAST(bought AS DATE), CAST(arrived - INTERVAL 1 MICROSECOND AS DATE)) + 1 AS INTEGER)
               AS days_needed
    FROM order_delivery_status
    JOIN order_steps USING (order_id)
    LEFT JOIN stage_customers USING (customer_id)
    WHERE bought IS NOT NULL AND promised IS NOT NULL AND is_late IS NOT NULL
      AND coalesce(order_delivery_status.order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
)
SELECT state, count(*) AS order_count, avg(1 - is_late) AS kept_share,
       avg(delivery_days_estimated) AS mean_promised_days,
       list_sort(list(days_needed), 'ASC', 'NULLS LAST')[(9 * count(*) + 9) // 10] AS safe_days,
       mean_promised_days - safe_days AS slack_days
FROM parcels
GROUP BY state
