-- Every pair of vectors with the same label is compared, which only a small table allows.
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT one.vec_id AS src, other.vec_id AS dst
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
    WHERE src != dst AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = vec_id WHERE origin < dst
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE src = vec_id) AS n_links,
    min(origin) AS component_id,
    vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
