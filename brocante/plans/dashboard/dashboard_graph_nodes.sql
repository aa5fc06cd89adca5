SELECT
    *,
    CASE type
        WHEN 'USER' THEN '#4C78A8' WHEN 'SELLER' THEN '#F58518' WHEN 'PRODUCT' THEN '#54A24B'
        ELSE '#999999'
    END AS color,
    CASE type WHEN 'PRODUCT' THEN 22 WHEN 'SELLER' THEN 18 ELSE 14 END AS size,
    '<b>' || label || '</b><br>ID: ' || id || '<br>Type: ' || type AS hover
FROM (SELECT id, coalesce(type, 'UNKNOWN') AS type, coalesce(label, id) AS label FROM current_vertices)
WHERE id IN (SELECT unnest([src, dst]) FROM sampled_edges)
