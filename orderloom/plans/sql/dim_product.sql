SELECT md5(product_id) AS product_key, *,
       TRY_CAST(CAST(product_length_cm AS HUGEINT) * product_height_cm * product_width_cm AS BIGINT)
           AS product_volume_cm3
FROM (SELECT * FROM stage_products UNION ALL VALUES ('UNKNOWN', 'UNASSIGNED', 0, 0, 0, 0))
