SELECT
    src,
    dst,
    arg_min(relationship, list_position(['ACHAT', 'VOUT', 'AIME', 'PROPOSE'], relationship)) AS relationship,
    count(DISTINCT relationship)::INT AS nb_relationships,
    count(*) AS weight,
    min(timestamp_ts) AS first_seen,
    max(timestamp_ts) AS last_seen
FROM event_edges
GROUP BY src, dst
