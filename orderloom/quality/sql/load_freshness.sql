WITH loads AS (
    SELECT table_name, loaded_at, count(*) AS n FROM gate_outcomes GROUP BY ALL
    UNION ALL
    SELECT 'category_translation_raw', loaded_at, count(*) FROM category_translation_raw GROUP BY ALL
)
SELECT table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(n) AS load_count,
       max(loaded_at) AS last_loaded_at, coalesce(arg_max(n, loaded_at), 0) AS last_load_rows,
       hours_between(last_loaded_at, TIMESTAMP '2018-10-02') AS age_hours
FROM (SELECT table_name FROM entity_names UNION ALL SELECT 'category_translation_raw')
LEFT JOIN loads USING (table_name)
GROUP BY table_name
