-- The newest stored row of each id.
SELECT id, type, label
FROM stored_vertices
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, type NULLS LAST, label NULLS LAST) = 1
