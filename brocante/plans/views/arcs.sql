-- The links between different ids, once in each direction.
SELECT src AS id, dst AS neighbor FROM event_edges WHERE src <> dst
UNION
SELECT dst, src FROM event_edges WHERE src <> dst
