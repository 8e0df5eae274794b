WITH verdicts (metric_category, source_entity, loaded_at, is_affected) AS (
    SELECT 'PRIMARY_KEY_CONSTRAINT', if(table_name = 'geolocation_raw', '', 'STR_') || upper(table_name), loaded_at,
           reason = 'NULL_KEY'
    FROM gate_outcomes
    UNION ALL SELECT 'RANGE_BOUNDS_CONSTRAINT', 'GEOLOCATION_RAW', loaded_at, is_outside FROM judged_points
    UNION ALL SELECT 'CHRONOLOGY_VIOLATION', 'STR_ORDER_RAW', loaded_at, bought > arrived FROM judged_orders
    UNION ALL
    SELECT 'FORMAT_VALUE_CONSTRAINT', 'STR_ORDER_ITEM_RAW', loaded_at,
           least(read_money(price), read_money(freight_value)) < 0
    FROM order_item_raw
), daily AS (
    SELECT CAST(loaded_at AS DATE) AS batch_date, metric_category, source_entity,
           count(*) FILTER (is_affected) AS records_affected_count, count(*) AS rows_read
    FROM verdicts
    GROUP BY ALL
), with_history AS (
    SELECT today.*, sum(past.records_affected_count) AS past_affected, sum(past.rows_read) AS past_rows
    FROM daily AS today
    LEFT JOIN daily AS past ON past.metric_category = today.metric_category
        AND past.source_entity = today.source_entity AND past.batch_date < today.batch_date
    GROUP BY ALL
)
SELECT * EXCLUDE (past_affected, past_rows, pooled),
       records_affected_count / rows_read AS rate, past_affected / past_rows AS earlier_rate,
       (rate - earlier_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / rows_read + 1 / past_rows)), 0) AS z_score,
       coalesce(z_score > 3, false) AS is_spike
FROM (SELECT *, (records_affected_count + past_affected) / (rows_read + past_rows) AS pooled FROM with_history)
