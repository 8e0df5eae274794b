-- The delay and mean score of every order that has both.
SELECT delay_days, mean_score AS score
FROM order_delivery_status
JOIN order_summary USING (order_id)
WHERE delay_days IS NOT NULL AND mean_score IS NOT NULL
