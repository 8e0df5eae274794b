SELECT coalesce(first_state, 'all') AS state, count(*) FILTER (number = 1) AS buyer_count,
       count(*) FILTER (number = 2) AS repeat_buyers, repeat_buyers / buyer_count AS repeat_rate,
       median(CAST(CAST(purchased_at AS DATE) - CAST(first_at AS DATE) AS DOUBLE)) FILTER (number = 2)
           AS median_days_to_second
FROM numbered_buyer_orders
GROUP BY ROLLUP (first_state)
HAVING count(*) > 0
