SELECT seller_id, band_km, count(*) AS item_count, sum(freight) / sum(distance_km) AS freight_per_km, band_median
FROM (SELECT *, median(freight / distance_km) OVER (PARTITION BY band_km) AS band_median
      FROM banded_shipments
      WHERE distance_km > 0)
GROUP BY ALL
HAVING freight_per_km > 2 * band_median
