-- The lines with a freight and a known distance, each with its band of distance.
SELECT seller_id, CAST(floor(distance_km / 100) * 100 AS INTEGER) AS band_km, distance_km,
       CAST(freight_value AS DOUBLE) AS freight
FROM shipment_distance
WHERE distance_km IS NOT NULL AND freight_value IS NOT NULL
