WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, label,
           CASE WHEN list_count(embedding) = len(embedding) THEN CAST(embedding AS DOUBLE[]) END AS vector
    FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors WHERE isfinite(list_dot_product(vector, vector)) AND list_dot_product(vector, vector) > 0
), links AS MATERIALIZED (
    SELECT a.number, b.number AS other
    FROM usable a
    JOIN usable b ON a.label = b.label AND a.number <> b.number
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
), reached AS (
    SELECT number, vec_id AS reached_id FROM vectors
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (number)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.number = vectors.number) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors
JOIN (SELECT number, min(reached_id) AS component_id FROM reached GROUP BY number) USING (number)
