WITH cohorts AS (
    SELECT *, CAST(date_trunc('month', first_at) AS DATE) AS cohort_month,
           count(DISTINCT buyer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM numbered_buyer_orders
)
SELECT cohort_month, CAST(date_diff('month', first_at, purchased_at) AS INTEGER) AS month_offset, cohort_size,
       count(DISTINCT buyer_id) AS active_buyers, active_buyers / cohort_size AS retention, count(*) AS order_count,
       money_total(order_value) AS order_value
FROM cohorts
GROUP BY cohort_month, month_offset, cohort_size
