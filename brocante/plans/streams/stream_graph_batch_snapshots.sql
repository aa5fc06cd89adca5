SELECT
    delivery,
    count(*) AS total_events,
    sum((action_type = 'ACHAT')::INT)::BIGINT AS total_achats,
    sum(earned) AS revenue,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers,
    (SELECT count(DISTINCT id) FROM event_vertices WHERE delivery = e.delivery) AS vertex_count,
    (SELECT count(DISTINCT (src, dst, relationship)) FROM event_edges WHERE delivery = e.delivery)
        AS edge_count
FROM clean_events AS e
GROUP BY delivery
