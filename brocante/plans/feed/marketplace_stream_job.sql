WITH clean AS (SELECT * FROM feed_events WHERE is_clean),
newest AS (
    SELECT time_bucket(INTERVAL 30 SECOND, max(timestamp_ts)) AS start FROM feed_events WHERE is_valid
)
SELECT
    count(*) AS total_events,
    count(*) FILTER (action_type = 'ACHAT') AS total_achats,
    coalesce(sum(earned), 0) AS revenue,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers,
    (SELECT count(DISTINCT id) FROM (SELECT unnest([user_id, product_id, seller_id]) AS id FROM clean))
        AS vertex_count,
    count(DISTINCT (user_id, product_id, action_type)) + count(DISTINCT (seller_id, product_id))
        AS edge_count,
    (SELECT start FROM newest) AS newest_window_start,
    (SELECT count(*) FROM feed_events, newest WHERE is_valid AND timestamp_ts >= start)
        AS newest_window_events
FROM clean
