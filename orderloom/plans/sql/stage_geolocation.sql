SELECT zip_code_prefix, avg(latitude) AS latitude, avg(longitude) AS longitude, max(city) AS city, max(state) AS state
FROM judged_points
WHERE reason IS NULL
GROUP BY ALL
