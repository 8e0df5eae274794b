SELECT * EXCLUDE (inserted_date, processed_date) FROM merge_reviews
