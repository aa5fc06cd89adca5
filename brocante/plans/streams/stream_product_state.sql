SELECT
    product_id,
    first(seller_id ORDER BY timestamp_ts DESC, seller_id) AS seller_id,
    first(product_cat ORDER BY timestamp_ts DESC, product_cat) FILTER (product_cat IS NOT NULL) AS product_cat,
    first(price ORDER BY timestamp_ts DESC, price) FILTER (isfinite(price)) AS price,
    min(timestamp_ts) AS first_seen,
    max(timestamp_ts) AS last_seen,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat
FROM clean_events
GROUP BY product_id
