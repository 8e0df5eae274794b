WITH lines AS (
    SELECT order_id, order_item_id, shipment.freight_value, ln(shipment.freight_value) AS f, ln(distance_km) AS d,
           ln(product_weight_g) AS w
    FROM shipment_distance shipment
    JOIN stage_order_items USING (order_id, order_item_id)
    JOIN stage_products USING (product_id)
    WHERE shipment.freight_value > 0 AND distance_km > 0 AND product_weight_g > 0
), apart AS (
    SELECT *, d - w * regr_slope(d, w) OVER () AS d_alone, w - d * regr_slope(w, d) OVER () AS w_alone FROM lines
), slopes AS (
    SELECT *, regr_slope(f, d_alone) OVER () AS b, regr_slope(f, w_alone) OVER () AS c FROM apart
)
SELECT order_id, order_item_id, freight_value, exp(avg(f - b * d - c * w) OVER () + b * d + c * w) AS expected_freight,
       freight_value / expected_freight AS freight_ratio, b AS distance_elasticity, c AS weight_elasticity
FROM slopes
