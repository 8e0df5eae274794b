SELECT full_date, count(*) FILTER (day = full_date) AS order_count,
       money_total(CASE WHEN day = full_date THEN order_value END) AS order_value,
       count(day) AS order_count_28d, count(DISTINCT buyer_id) AS buyer_count_28d, avg(is_late) AS late_rate_28d
FROM calendar_days
LEFT JOIN (SELECT *, CAST(purchased_at AS DATE) AS day FROM order_summary) ON day BETWEEN full_date - 27 AND full_date
GROUP BY ALL
