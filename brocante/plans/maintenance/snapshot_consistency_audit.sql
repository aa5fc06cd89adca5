WITH vertices AS (SELECT DISTINCT batch_id, id FROM stored_vertices),
edges AS (
    SELECT e.batch_id, count(*) AS total, count(*) FILTER (s.id IS NULL OR d.id IS NULL) AS dangling
    FROM (SELECT DISTINCT * FROM stored_edges) AS e
    LEFT JOIN vertices AS s ON s.batch_id = e.batch_id AND s.id = e.src
    LEFT JOIN vertices AS d ON d.batch_id = e.batch_id AND d.id = e.dst
    GROUP BY e.batch_id
)
SELECT
    batch_id,
    coalesce(ids, 0) AS vertex_count,
    coalesce(total, 0) AS edge_count,
    coalesce(dangling, 0) AS dangling_edges,
    unique_users + unique_products + unique_sellers AS expected_vertices,
    CASE
        WHEN total_events IS NULL THEN 'no_kpis'
        WHEN total_events = 0 AND vertex_count = 0 AND edge_count = 0 THEN 'empty'
        WHEN vertex_count = 0 THEN 'no_vertices'
        WHEN edge_count = 0 THEN 'no_edges'
        WHEN dangling_edges > 0 OR vertex_count <> expected_vertices THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM (SELECT batch_id, count(*) AS ids FROM vertices GROUP BY batch_id)
FULL JOIN edges USING (batch_id)
FULL JOIN stored_kpis USING (batch_id)
