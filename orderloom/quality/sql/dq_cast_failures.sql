WITH readings AS (
    SELECT table_name, column_name, value, count(source_file) AS n,
           CASE WHEN regexp_matches(column_name, '^(order|review)_.*(timestamp|_at|_date)$')
                THEN read_time(value) IS NULL
                WHEN column_name IN ('price', 'freight_value', 'payment_value') THEN read_money(value) IS NULL
                WHEN column_name IN ('geolocation_lat', 'geolocation_lng') THEN read_double(value) IS NULL
                WHEN regexp_matches(column_name, '(item_id|sequential|installments|score|_g|_cm)$')
                THEN read_int(value) IS NULL END AS is_lost
    FROM raw_cells
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(if(value IS NULL, n, 0)) AS BIGINT) AS null_count,
       CAST(sum(if(is_lost AND value IS NOT NULL, n, 0)) AS BIGINT) AS failure_count,
       first(value ORDER BY n DESC, value) FILTER (is_lost AND value IS NOT NULL) AS top_bad_text
FROM readings
WHERE is_lost IS NOT NULL
GROUP BY ALL
