SELECT
    strftime(timestamp_ts, '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
    user_id, user_city, product_id, product_cat, seller_id, action_type,
    CASE WHEN isfinite(price) THEN round(price, 2) END AS price
FROM clean_events
