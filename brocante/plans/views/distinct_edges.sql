-- One edge per source, destination and relationship.
SELECT DISTINCT src, dst, relationship
FROM event_edges
