WITH shares AS (
    SELECT seller_id, order_id, is_late, mean_score, count(*) AS items, sum(price) AS sales
    FROM stage_order_items
    JOIN order_summary USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, CAST(coalesce(sum(items), 0) AS BIGINT) AS item_count, count(order_id) AS order_count,
       money_total(sales) AS sales_value, avg(is_late) AS late_rate, avg(shares.mean_score) AS mean_score,
       rank() OVER (ORDER BY money_total(sales) DESC) AS sales_rank
FROM stage_sellers
LEFT JOIN shares USING (seller_id)
GROUP BY seller_id
