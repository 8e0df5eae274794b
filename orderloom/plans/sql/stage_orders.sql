SELECT DISTINCT ON (order_id) * EXCLUDE (batch_date, place) FROM ranked_order_versions ORDER BY place
