-- Every point, cleaned, with the reason for dropping it, if there is one.
WITH points AS (
    SELECT *, read_double(geolocation_lat) AS latitude, read_double(geolocation_lng) AS longitude,
           ['nan', 'inf', 'infinity', '-inf', '-infinity'] AS endless
    FROM geolocation_raw
)
SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_code_prefix, latitude, longitude,
       clean_name(geolocation_city) AS city, clean_label(geolocation_state) AS state,
       coalesce(latitude < -33.8 OR latitude > 5.3 OR longitude < -74.0 OR longitude > -34.7
                OR list_has_any(endless, [clean_id(geolocation_lat), clean_id(geolocation_lng)]), false) AS is_outside,
       CASE WHEN zip_code_prefix IS NULL THEN 'NULL_KEY'
            WHEN is_outside THEN 'OUT_OF_BOUNDS'
            WHEN latitude + longitude IS NULL THEN 'CAST_FAILURE' END AS reason,
       geolocation_zip_code_prefix AS raw_key, loaded_at, source_file
FROM points
