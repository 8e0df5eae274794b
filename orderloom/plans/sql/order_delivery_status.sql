SELECT order_id, order_status,
       CAST(CAST(arrived AS DATE) - CAST(bought AS DATE) AS INTEGER) AS delivery_days_actual,
       CAST(CAST(promised AS DATE) - CAST(bought AS DATE) AS INTEGER) AS delivery_days_estimated,
       CAST(CAST(arrived AS DATE) - CAST(promised AS DATE) AS INTEGER) AS delay_days,
       CASE WHEN order_status = 'CANCELED' OR order_status = 'UNAVAILABLE' THEN 1
            WHEN arrived IS NOT NULL THEN if(promised < arrived, 1, 0)
            WHEN promised < TIMESTAMP '2018-10-01' THEN 1 END AS is_late
FROM order_steps
