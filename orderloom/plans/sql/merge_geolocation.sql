WITH daily AS (
    SELECT zip_code_prefix, avg(latitude) AS latitude, avg(longitude) AS longitude, max(city) AS city,
           max(state) AS state, CAST(loaded_at AS DATE) AS day
    FROM judged_points
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (zip_code_prefix) * EXCLUDE (day),
       min(day) OVER (PARTITION BY zip_code_prefix) AS inserted_date, day AS processed_date
FROM daily
ORDER BY day DESC
