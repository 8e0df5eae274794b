-- Each buyer's orders in sequence, with the time and state of the first.
SELECT *, row_number() OVER history AS number, first(purchased_at) OVER history AS first_at,
       coalesce(first(customer_state) OVER history, 'UNKNOWN') AS first_state
FROM order_summary
WHERE buyer_id IS NOT NULL AND purchased_at IS NOT NULL
WINDOW history AS (PARTITION BY buyer_id ORDER BY purchased_at, order_id)
