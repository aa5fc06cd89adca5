SELECT
    *,
    CASE relationship
        WHEN 'AIME' THEN '#8ECAE6' WHEN 'VOUT' THEN '#FFB703' WHEN 'ACHAT' THEN '#D62828'
        WHEN 'PROPOSE' THEN '#6A4C93' ELSE '#999999'
    END AS color,
    src || ' → ' || dst || '<br>' || relationship AS hover
FROM (
    SELECT
        src,
        dst,
        coalesce(first(relationship ORDER BY
            list_position(['ACHAT', 'VOUT', 'AIME', 'PROPOSE'], relationship) NULLS LAST,
            relationship NULLS LAST
        ), '') AS relationship
    FROM sampled_edges
    WHERE src IN (SELECT id FROM stored_vertices) AND dst IN (SELECT id FROM stored_vertices)
    GROUP BY src, dst
)
