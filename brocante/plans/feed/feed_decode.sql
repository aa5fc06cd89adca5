SELECT timestamp, user_id, user_city, product_id, product_cat, seller_id, action_type, price
FROM feed_events
