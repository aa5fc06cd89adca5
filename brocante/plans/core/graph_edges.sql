SELECT * FROM distinct_edges
