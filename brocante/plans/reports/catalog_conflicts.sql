SELECT
    product_id, problem, seen, listed,
    count(*) AS nb_events,
    min(timestamp_ts) AS first_seen,
    max(timestamp_ts) AS last_seen
FROM (
    SELECT product_id, 'unlisted' AS problem, '' AS seen, '' AS listed, timestamp_ts
    FROM clean_events ANTI JOIN listings USING (product_id)
    UNION ALL
    SELECT product_id, 'category', e.product_cat, l.product_cat, timestamp_ts
    FROM clean_events AS e JOIN listings AS l USING (product_id)
    WHERE e.product_cat <> l.product_cat
    UNION ALL
    SELECT product_id, 'seller', e.seller_id, l.seller_id, timestamp_ts
    FROM clean_events AS e JOIN listings AS l USING (product_id)
    WHERE e.seller_id <> l.seller_id
)
GROUP BY ALL
