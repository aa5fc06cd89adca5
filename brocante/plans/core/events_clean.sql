SELECT timestamp, timestamp_ts, user_id, user_city, product_id, product_cat, seller_id, action_type, price
FROM clean_events
