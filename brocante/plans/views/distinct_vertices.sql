-- One vertex per id.
SELECT id, type, label
FROM event_vertices
QUALIFY row_number() OVER (PARTITION BY id ORDER BY rank, label) = 1
