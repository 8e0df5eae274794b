SELECT order_id, order_value, paid_value, CAST(paid_value - order_value AS DECIMAL(20, 2)) AS difference,
       CASE WHEN item_count = 0 THEN 'NO_ITEMS' WHEN payment_count = 0 THEN 'NO_PAYMENTS'
            WHEN paid_value > order_value THEN 'OVERPAID' ELSE 'UNDERPAID' END AS verdict
FROM order_summary
WHERE item_count = 0 OR payment_count = 0 OR paid_value <> order_value
