WITH arrivals AS (
    SELECT staging_table, CAST(loaded_at AS DATE) AS batch_date, if(reason IS NULL, clean_key, NULL) AS staged_key,
           batch_date = min(batch_date) OVER (PARTITION BY staging_table, staged_key) AS is_new
    FROM gate_outcomes
), days AS (
    SELECT batch_date FROM arrivals UNION SELECT CAST(loaded_at AS DATE) FROM category_translation_raw
), counts AS (
    SELECT batch_date, staging_table AS table_name, count(is_new) AS rows_read,
           count(DISTINCT staged_key) FILTER (is_new) AS rows_inserted,
           count(DISTINCT staged_key) FILTER (NOT is_new) AS rows_updated
    FROM (SELECT batch_date, unnest((SELECT list(staging_table) FROM entity_names)) AS staging_table FROM days)
    LEFT JOIN arrivals USING (batch_date, staging_table)
    GROUP BY ALL
)
SELECT *, CAST(sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY batch_date) AS BIGINT) AS rows_after
FROM counts
