WITH dated AS (
    SELECT *, loaded_at >= (SELECT CAST(max(loaded_at) AS DATE) FROM order_item_raw) AS is_new FROM order_item_versions
), actions AS (
    SELECT order_id, order_item_id,
           CASE WHEN bool_and(is_new) THEN 'INSERTED' WHEN bool_or(is_new) THEN 'UPDATED'
                ELSE 'UNTOUCHED' END AS merge_action
    FROM dated
    GROUP BY ALL
)
SELECT * FROM stage_order_items JOIN actions USING (order_id, order_item_id)
