WITH open_orders AS (
    SELECT full_date, promised < full_date AS is_overdue,
           CASE WHEN order_id IS NULL THEN NULL
                WHEN handed_over < full_date + 1 THEN 'transit'
                WHEN approved < full_date + 1 THEN 'carrier'
                ELSE 'approval' END AS step
    FROM calendar_days
    LEFT JOIN (SELECT * FROM order_steps WHERE coalesce(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE'))
           ON CAST(bought AS DATE) <= full_date AND full_date < coalesce(CAST(arrived AS DATE), DATE '9999-12-31')
)
SELECT full_date, count(*) FILTER (step = 'approval') AS awaiting_approval,
       count(*) FILTER (step = 'carrier') AS awaiting_carrier, count(*) FILTER (step = 'transit') AS in_transit,
       count(*) FILTER (is_overdue) AS overdue
FROM open_orders
GROUP BY ALL
