SELECT
    id,
    type,
    (SELECT count(*) FROM distinct_edges WHERE src = id) AS out_degree,
    (SELECT count(*) FROM distinct_edges WHERE dst = id) AS in_degree,
    (SELECT count(*) FROM distinct_edges WHERE dst = id AND relationship = 'ACHAT') AS nb_buyers,
    degree AS nb_neighbors
FROM distinct_vertices
JOIN degrees USING (id)
