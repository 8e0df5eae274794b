WITH unplaced AS (
    SELECT zip_code_prefix, count(*) AS address_count
    FROM (SELECT zip_code_prefix FROM stage_customers UNION ALL SELECT zip_code_prefix FROM stage_sellers)
    ANTI JOIN stage_geolocation USING (zip_code_prefix)
    WHERE zip_code_prefix IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS digits FROM stage_geolocation WHERE regexp_full_match(zip_code_prefix, '\d{5}')
), estimates AS (
    SELECT unplaced.zip_code_prefix, digits AS shared_digits, count(*) AS neighbours,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM unplaced
    JOIN known ON starts_with(unplaced.zip_code_prefix, left(known.zip_code_prefix, digits))
    GROUP BY ALL
)
SELECT DISTINCT ON (zip_code_prefix) *
FROM unplaced
LEFT JOIN estimates USING (zip_code_prefix)
ORDER BY shared_digits DESC
