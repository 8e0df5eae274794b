-- Every typed version of an order line that has a key.
WITH typed AS (
    SELECT clean_id(order_id) AS order_id, read_int(order_item_id) AS order_item_id,
           clean_id(product_id) AS product_id, clean_id(seller_id) AS seller_id, read_money(price) AS price,
           read_money(freight_value) AS freight_value, read_time(shipping_limit_date) AS deadline, loaded_at
    FROM order_item_raw
)
SELECT * REPLACE (CAST(if(price < 0, 0, price) AS DECIMAL(10, 2)) AS price,
                  CAST(if(freight_value < 0, 0, freight_value) AS DECIMAL(10, 2)) AS freight_value)
FROM typed
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
