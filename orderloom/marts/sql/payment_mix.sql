WITH payments AS (
    SELECT *, coalesce(payment_type, 'UNKNOWN') AS method, row_number() OVER (PARTITION BY order_id, method) AS number
    FROM fact_payments
    JOIN order_steps USING (order_id)
    WHERE bought IS NOT NULL
)
SELECT CAST(date_trunc('month', bought) AS DATE) AS purchase_month, method AS payment_type, count(*) AS payment_count,
       money_total(payment_value) AS paid_value, avg(payment_installments) AS mean_installments,
       count(DISTINCT order_id) AS order_count,
       avg(hours_between(bought, approved)) FILTER (number = 1 AND approved >= bought) AS mean_approval_hours
FROM payments
GROUP BY purchase_month, method
