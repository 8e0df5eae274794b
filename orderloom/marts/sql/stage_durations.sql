-- The time in each stage, for the orders that passed all steps in sequence.
SELECT order_id, CAST(date_trunc('month', bought) AS DATE) AS purchase_month, arrived > promised AS is_overdue,
       unnest(['APPROVAL', 'HANDLING', 'TRANSIT']) AS stage,
       unnest([epoch_us(approved) - epoch_us(bought), epoch_us(handed_over) - epoch_us(approved),
               epoch_us(arrived) - epoch_us(handed_over)]) AS micros
FROM order_steps
WHERE bought <= approved AND approved <= handed_over AND handed_over <= arrived
