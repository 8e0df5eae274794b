WITH counts AS (
    SELECT zip_code_prefix, count(*) AS point_count,
           count(*) FILTER (CAST(loaded_at AS DATE) = processed_date) AS merged_points
    FROM judged_points
    JOIN merge_geolocation USING (zip_code_prefix)
    WHERE reason IS NULL
    GROUP BY zip_code_prefix
)
SELECT zip_code_prefix, point_count, processed_date, merged_points,
       if(great_circle_km(overall, merged) < 0.001, 0, great_circle_km(overall, merged)) AS shift_km
FROM counts
JOIN stage_geolocation AS overall USING (zip_code_prefix)
JOIN merge_geolocation AS merged USING (zip_code_prefix)
