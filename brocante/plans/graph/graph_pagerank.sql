WITH RECURSIVE scores(step, id, degree, score) AS (
    SELECT 0, id, degree, 1 / count(*) OVER () FROM degrees
    UNION ALL
    SELECT
        step + 1,
        id,
        degree,
        (0.15 + 0.85 * sum(CASE WHEN degree = 0 THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(inflow, 0)
    FROM scores
    LEFT JOIN (
        SELECT neighbor AS id, sum(score / degree) AS inflow FROM scores JOIN arcs USING (id) GROUP BY neighbor
    ) USING (id)
    WHERE step < 20
)
SELECT id, degree, score FROM scores WHERE step = 20
