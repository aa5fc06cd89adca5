SELECT
    table_name,
    (row_number() OVER (
        PARTITION BY table_name ORDER BY batch_id DESC, value_1, value_2 NULLS LAST, value_3 NULLS LAST
    ))::INT AS position,
    count(*) OVER (PARTITION BY table_name) AS row_count,
    column_names, value_1, value_2, value_3
FROM (
    SELECT 'vertices', 'id,type,label', batch_id, id, type, label FROM stored_vertices
    UNION ALL
    SELECT 'edges', 'src,dst,relationship', batch_id, src, dst, relationship FROM stored_edges
) AS logs(table_name, column_names, batch_id, value_1, value_2, value_3)
QUALIFY position <= 10
