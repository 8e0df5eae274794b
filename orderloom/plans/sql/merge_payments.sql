WITH dated AS (
    SELECT *, loaded_at >= CAST(max(loaded_at) OVER () AS DATE) AS is_new FROM payment_versions
), actions AS (
    SELECT order_id, payment_sequential,
           CASE WHEN bool_and(is_new) THEN 'INSERTED' WHEN bool_or(is_new) THEN 'UPDATED'
                ELSE 'UNTOUCHED' END AS merge_action
    FROM dated
    GROUP BY ALL
)
SELECT * FROM stage_payments JOIN actions USING (order_id, payment_sequential)
