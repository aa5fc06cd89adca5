SELECT
    ['city_category', 'city', 'category', 'all'][grouping(user_city, product_cat) + 1] AS level,
    user_city,
    product_cat,
    count(*) AS total_events,
    sum((action_type = 'ACHAT')::INT)::BIGINT AS total_achats,
    sum(earned) AS revenue,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers
FROM clean_events
GROUP BY CUBE (user_city, product_cat)
HAVING count(*) > 0
