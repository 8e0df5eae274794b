WITH versions AS (
    SELECT clean_id(review_id) AS review_id, clean_id(order_id) AS order_id, read_int(review_score) AS review_score,
           read_time(review_creation_date) AS review_creation_date,
           read_time(review_answer_timestamp) AS review_answer_timestamp, loaded_at
    FROM order_review_raw
    WHERE review_id || order_id IS NOT NULL
)
SELECT DISTINCT ON (review_id, order_id) * EXCLUDE (loaded_at),
       CAST(min(loaded_at) OVER (PARTITION BY review_id, order_id) AS DATE) AS inserted_date,
       CAST(loaded_at AS DATE) AS processed_date
FROM versions
ORDER BY loaded_at DESC, review_answer_timestamp DESC NULLS FIRST, review_creation_date DESC NULLS FIRST,
         review_score DESC
