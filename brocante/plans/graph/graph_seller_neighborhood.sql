WITH RECURSIVE walks(id, hops) AS (
    (SELECT seller_id, 0 FROM clean_events GROUP BY seller_id ORDER BY count(DISTINCT product_id) DESC, seller_id LIMIT 1)
    UNION
    SELECT neighbor, hops + 1 FROM walks JOIN arcs USING (id) WHERE hops < 3
),
distances AS (SELECT id, min(hops) AS hops FROM walks GROUP BY id)
SELECT src, dst, relationship, s.hops AS src_hops, d.hops AS dst_hops
FROM distinct_edges
JOIN distances AS s ON s.id = src
JOIN distances AS d ON d.id = dst
