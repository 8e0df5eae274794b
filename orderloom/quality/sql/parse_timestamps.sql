SELECT value AS raw_text, count(*) AS occurrences, read_time(value) AS parsed_at, day_key(parsed_at) AS date_key
FROM raw_cells
WHERE value IS NOT NULL AND table_name = 'order_raw' AND column_name NOT IN ('order_id', 'customer_id', 'order_status')
GROUP BY value
