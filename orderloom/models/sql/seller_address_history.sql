WITH daily AS (
    SELECT DISTINCT ON (seller_id, valid_from) * EXCLUDE (loaded_at), CAST(loaded_at AS DATE) AS valid_from,
           [zip_code_prefix, city, state] AS address
    FROM seller_versions
    ORDER BY loaded_at DESC, zip_code_prefix DESC, city DESC, state DESC
), ended AS (
    SELECT *, (SELECT min(later.valid_from) FROM daily AS later
               WHERE later.seller_id = held.seller_id AND later.valid_from > held.valid_from
                 AND later.address IS DISTINCT FROM held.address) AS valid_to
    FROM daily AS held
)
SELECT seller_id, min(valid_from) AS valid_from, valid_to, zip_code_prefix, city, state FROM ended GROUP BY ALL
