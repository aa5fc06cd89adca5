-- Every id with its number of links.
SELECT id, count(neighbor) AS degree
FROM distinct_vertices
LEFT JOIN arcs USING (id)
GROUP BY id
