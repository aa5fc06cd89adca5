-- The three vertices of each clean event, repeats included; the lowest rank wins an id.
SELECT user_id AS id, 'USER' AS type, user_id AS label, 1 AS rank, timestamp_ts, delivery
FROM clean_events
UNION ALL
SELECT product_id, 'PRODUCT', concat_ws(' - ', product_id, product_cat), 2, timestamp_ts, delivery
FROM clean_events
UNION ALL
SELECT seller_id, 'SELLER', seller_id, 3, timestamp_ts, delivery
FROM clean_events
