-- Per order, the version that inserted it and the one that last updated it.
SELECT order_id, arg_min(version, batch_date) AS oldest, arg_max(version, batch_date) AS newest
FROM daily_orders AS version
GROUP BY order_id
