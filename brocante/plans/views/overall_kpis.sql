-- The six KPIs of all clean events.
SELECT
    count(*) AS total_events,
    sum((action_type = 'ACHAT')::INT)::BIGINT AS total_achats,
    sum(earned) AS revenue,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers
FROM clean_events
