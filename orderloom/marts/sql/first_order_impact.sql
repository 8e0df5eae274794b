SELECT CAST(year(first_purchased_at) AS INTEGER) AS cohort_year,
       coalesce(['ON_TIME', 'LATE'][first_is_late + 1], 'OPEN') AS first_outcome,
       count(*) AS buyer_count, count(*) FILTER (order_count > 1) AS repeat_buyers,
       avg(if(order_count > 1, 1, 0)) AS repeat_rate, CAST(sum(order_count) - count(*) AS BIGINT) AS later_orders,
       money_total(later_value) AS later_value, avg(lifetime_value) AS mean_lifetime_value
FROM buyer_lifetime_value
GROUP BY ALL
