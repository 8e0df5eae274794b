WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS MATERIALIZED (
    SELECT number, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts
), passages AS (
    SELECT *, md5(string_agg(word, ' ') OVER (PARTITION BY number ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))
                  AS passage
    FROM places
), endings AS (
    SELECT *, coalesce(place >= 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id, false) AS ends_repeat
    FROM passages
), judged AS (
    SELECT *, bool_or(ends_repeat) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
                  AS is_removed
    FROM endings
)
SELECT texts.doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts
LEFT JOIN judged USING (number)
GROUP BY number, texts.doc_id
