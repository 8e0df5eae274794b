SELECT band_km, count(*) AS item_count, avg(freight) AS mean_freight,
       sum(freight) / nullif(sum(distance_km), 0) AS freight_per_km,
       median(freight / nullif(distance_km, 0)) AS median_freight_per_km
FROM banded_shipments
GROUP BY ALL
