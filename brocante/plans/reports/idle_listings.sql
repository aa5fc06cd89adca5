SELECT
    l.product_id,
    l.product_cat,
    l.seller_id,
    count(timestamp_ts) AS nb_events,
    max(timestamp_ts) AS last_event_at,
    count(*) FILTER (action_type = 'ACHAT') > 0 AS ever_bought
FROM listings AS l
LEFT JOIN valid_events USING (product_id)
GROUP BY ALL
HAVING count(*) FILTER (timestamp_ts >= '2026-03-12') = 0
