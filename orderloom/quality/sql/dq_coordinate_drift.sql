WITH offsets AS (
    SELECT zip_code_prefix, point.state, great_circle_km(centre, point) AS exact_km,
           if(exact_km < 0.001, 0, exact_km) AS km
    FROM judged_points point
    JOIN stage_geolocation centre USING (zip_code_prefix)
    WHERE reason IS NULL
)
SELECT zip_code_prefix, count(*) AS point_count, avg(km) AS mean_offset_km, max(km) AS max_offset_km,
       count(*) FILTER (km > 50) AS stray_points, count(DISTINCT state) AS state_count
FROM offsets
GROUP BY ALL
