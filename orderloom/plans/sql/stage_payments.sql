SELECT DISTINCT ON (order_id, payment_sequential) * EXCLUDE (loaded_at)
FROM payment_versions
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
ORDER BY loaded_at DESC, payment_type DESC, payment_installments DESC, payment_value DESC
