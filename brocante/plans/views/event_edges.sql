-- The two edges of each clean event, repeats included.
SELECT user_id AS src, product_id AS dst, action_type AS relationship, timestamp_ts, delivery
FROM clean_events
UNION ALL
SELECT seller_id, product_id, 'PROPOSE', timestamp_ts, delivery
FROM clean_events
