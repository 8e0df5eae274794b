SELECT * FROM stage_payments
