WITH by_line AS (
    SELECT seller_state, customer_state, count(*) AS item_count, avg(distance_km) AS mean_distance_km,
           avg(freight_value) AS mean_freight
    FROM shipment_distance
    GROUP BY ALL
), by_order AS (
    SELECT seller_state, customer_state, count(*) AS order_count,
           median(CAST(delivery_days_actual AS DOUBLE)) AS median_delivery_days, avg(is_late) AS late_rate
    FROM (SELECT DISTINCT seller_state, customer_state, order_id FROM shipment_distance)
    JOIN order_delivery_status USING (order_id)
    GROUP BY ALL
)
SELECT * FROM by_line JOIN by_order USING (seller_state, customer_state)
