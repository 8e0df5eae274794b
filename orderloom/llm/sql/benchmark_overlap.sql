WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), item_windows AS (
    SELECT id AS item_id, ahead, len(ahead) AS size FROM places WHERE is_item AND (place = 1 OR len(ahead) = 10)
), runs AS (
    SELECT number, place, ahead[:size] AS ahead FROM places, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT number, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS hit
    FROM runs
    JOIN item_windows USING (ahead)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (number)
WHERE NOT is_item
GROUP BY number, id
