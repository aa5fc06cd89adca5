SELECT
    fresh.*,
    CASE
        WHEN known.id IS NULL THEN 'inserted'
        WHEN known.type = fresh.type AND known.label = fresh.label THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM distinct_vertices AS fresh
LEFT JOIN current_vertices AS known ON known.id = fresh.id
UNION ALL
SELECT *, 'kept'
FROM current_vertices
ANTI JOIN distinct_vertices USING (id)
