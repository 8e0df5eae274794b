SELECT seller_id, count(*) AS item_count, count(*) FILTER (handed_over > deadline) AS missed_items,
       missed_items / item_count AS miss_rate,
       avg(hours_between(deadline, handed_over)) FILTER (handed_over > deadline) AS mean_overdue_hours
FROM stage_order_items
JOIN (SELECT order_id, order_item_id, max(deadline) AS deadline FROM order_item_versions GROUP BY ALL)
     USING (order_id, order_item_id)
JOIN order_steps USING (order_id)
WHERE seller_id IS NOT NULL AND deadline IS NOT NULL AND handed_over IS NOT NULL
GROUP BY seller_id
