SELECT
    file_name,
    line_no,
    line,
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN timestamp_ts IS NULL THEN 'bad_timestamp'
        WHEN NOT is_valid THEN 'unknown_action'
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN product_id IS NULL THEN 'missing_product'
        ELSE 'missing_seller'
    END AS reason,
    is_valid AS counts_in_windows
FROM feed_events
WHERE NOT is_clean
