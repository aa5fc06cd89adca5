SELECT
    time_bucket(INTERVAL 12 HOUR, timestamp_ts) - to_hours(back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS total_events,
    sum((action_type = 'ACHAT')::INT)::BIGINT AS total_achats,
    sum(earned) AS revenue,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers
FROM clean_events, (VALUES (0), (12)) AS offsets(back)
GROUP BY ALL
