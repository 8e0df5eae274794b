SELECT 'PRIMARY_KEY_CONSTRAINT' AS metric_category,
       if(table_name = 'geolocation_raw', '', 'STR_') || upper(table_name) AS source_entity,
       null_key AS records_affected_count
FROM dq_attrition_ledger
UNION ALL SELECT 'RANGE_BOUNDS_CONSTRAINT', 'GEOLOCATION_RAW', count(*) FROM judged_points WHERE is_outside
UNION ALL SELECT 'CHRONOLOGY_VIOLATION', 'STR_ORDER_RAW', count(*) FROM judged_orders WHERE bought > arrived
UNION ALL
SELECT 'FORMAT_VALUE_CONSTRAINT', 'STR_ORDER_ITEM_RAW', count(*)
FROM order_item_raw
WHERE least(read_money(price), read_money(freight_value)) < 0
UNION ALL
SELECT 'REFERENTIAL_INTEGRITY', 'ORDER_ITEM', count(*)
FROM stage_order_items ANTI JOIN product_versions USING (product_id)
