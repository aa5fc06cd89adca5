SELECT * FROM distinct_vertices
