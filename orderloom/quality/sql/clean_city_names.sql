SELECT geolocation_city AS raw_city, count(*) AS row_count, clean_name(geolocation_city) AS clean_city,
       upper(trim(regexp_replace(regexp_replace(strip_accents(geolocation_city), '[^A-Za-z0-9 ]', '', 'g'),
                                 ' +', ' ', 'g'))) AS folded_city
FROM geolocation_raw
WHERE geolocation_city IS NOT NULL
GROUP BY geolocation_city
