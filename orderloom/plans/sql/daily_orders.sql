-- The version of each order that each day's batch brings.
SELECT DISTINCT ON (order_id, batch_date) * FROM ranked_order_versions ORDER BY place
