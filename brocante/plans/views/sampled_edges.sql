-- The 100 stored edges that the dashboard starts from.
SELECT DISTINCT batch_id, src, dst, relationship
FROM stored_edges
ORDER BY batch_id DESC, src, dst, relationship NULLS LAST
LIMIT 100
