SELECT review_id, order_id, review_score, day_key(review_creation_date) AS review_date_key FROM stage_reviews
