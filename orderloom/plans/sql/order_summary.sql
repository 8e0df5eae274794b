WITH items AS (
    SELECT order_id, count(*) AS n, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS total
    FROM stage_order_items
    GROUP BY ALL
), payments AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS total FROM stage_payments GROUP BY ALL
), reviews AS (
    SELECT order_id, count(*) AS n, avg(review_score) AS mean_score
    FROM stage_reviews
    WHERE review_score IN (1, 2, 3, 4, 5)
    GROUP BY ALL
)
SELECT order_id, customer_unique_id AS buyer_id, state AS customer_state, bought AS purchased_at, is_late,
       coalesce(items.n, 0) AS item_count, CAST(coalesce(items.total, 0) AS DECIMAL(20, 2)) AS order_value,
       coalesce(payments.n, 0) AS payment_count, CAST(coalesce(payments.total, 0) AS DECIMAL(20, 2)) AS paid_value,
       coalesce(reviews.n, 0) AS review_count, mean_score
FROM order_steps
JOIN order_delivery_status USING (order_id)
LEFT JOIN stage_customers USING (customer_id)
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN reviews USING (order_id)
