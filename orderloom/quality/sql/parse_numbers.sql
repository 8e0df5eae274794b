SELECT value AS raw_text, count(*) AS occurrences, read_int(value) AS as_int, read_money(value) AS as_money,
       read_double(value) AS as_double
FROM raw_cells
WHERE value IS NOT NULL
  AND column_name IN ('price', 'freight_value', 'payment_value', 'product_weight_g', 'geolocation_lat')
GROUP BY value
