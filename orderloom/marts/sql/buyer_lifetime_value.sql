SELECT buyer_id, max(order_id) FILTER (number = 1) AS first_order_id, first_at AS first_purchased_at,
       max(is_late) FILTER (number = 1) AS first_is_late, first_state, max(purchased_at) AS last_purchased_at,
       count(*) AS order_count, money_total(order_value) AS lifetime_value,
       money_total(CASE WHEN number > 1 THEN order_value END) AS later_value
FROM numbered_buyer_orders
GROUP BY ALL
