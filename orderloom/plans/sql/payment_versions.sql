-- Every typed version of a payment.
SELECT clean_id(order_id) AS order_id, read_int(payment_sequential) AS payment_sequential,
       clean_label(payment_type) AS payment_type, read_int(payment_installments) AS payment_installments,
       read_money(payment_value) AS payment_value, loaded_at
FROM order_payment_raw
