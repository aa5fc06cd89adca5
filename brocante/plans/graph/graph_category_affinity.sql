WITH RECURSIVE seeds AS (SELECT DISTINCT product_id FROM clean_events WHERE product_cat = 'Camping'),
scores(step, id, degree, weight, score) AS (
    SELECT 0, id, degree, CASE WHEN product_id IS NULL THEN 0 ELSE 1 / count(product_id) OVER () END AS weight, weight
    FROM degrees
    LEFT JOIN seeds ON product_id = id
    UNION ALL
    SELECT step + 1, id, degree, weight, 0.15 * weight + 0.85 * coalesce(inflow, 0)
    FROM scores
    LEFT JOIN (
        SELECT neighbor AS id, sum(score / degree) AS inflow FROM scores JOIN arcs USING (id) GROUP BY neighbor
    ) USING (id)
    WHERE step < 20
)
SELECT id, weight > 0 AS is_seed, score FROM scores WHERE step = 20
