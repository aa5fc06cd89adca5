SELECT
    src,
    dst,
    relationship,
    CASE WHEN s.id IS NOT NULL THEN 'dst' WHEN d.id IS NOT NULL THEN 'src' ELSE 'both' END AS missing,
    count(DISTINCT batch_id) AS nb_batches,
    max(batch_id) AS last_batch_id
FROM stored_edges
LEFT JOIN current_vertices AS s ON s.id = src
LEFT JOIN current_vertices AS d ON d.id = dst
WHERE s.id IS NULL OR d.id IS NULL
GROUP BY ALL
