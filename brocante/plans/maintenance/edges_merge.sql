SELECT
    src,
    dst,
    relationship,
    CASE count(batch_id) WHEN 0 THEN 'inserted' WHEN count(*) THEN 'kept' ELSE 'matched' END AS outcome,
    min(batch_id) AS first_batch_id
FROM (SELECT * FROM stored_edges UNION ALL BY NAME SELECT * FROM distinct_edges)
GROUP BY ALL
