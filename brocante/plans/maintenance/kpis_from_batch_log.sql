WITH arrivals AS (
    SELECT type, id, min(batch_id) AS batch_id
    FROM stored_vertices
    SEMI JOIN stored_kpis USING (batch_id)
    GROUP BY ALL
)
SELECT
    batch_id,
    (sum(total_events) OVER so_far)::BIGINT AS total_events,
    coalesce(sum(total_achats) OVER so_far, 0)::BIGINT AS total_achats,
    coalesce(sum(revenue) OVER so_far, 0) AS revenue,
    (sum(count(*) FILTER (type = 'USER')) OVER so_far)::BIGINT AS unique_users,
    (sum(count(*) FILTER (type = 'PRODUCT')) OVER so_far)::BIGINT AS unique_products,
    (sum(count(*) FILTER (type = 'SELLER')) OVER so_far)::BIGINT AS unique_sellers
FROM stored_kpis
LEFT JOIN arrivals USING (batch_id)
GROUP BY batch_id, total_events, total_achats, revenue
WINDOW so_far AS (ORDER BY batch_id)
