SELECT DISTINCT
    user_id,
    product_id,
    intent.timestamp_ts AS intent_at,
    purchase.timestamp_ts AS purchase_at,
    epoch(purchase_at - intent_at)::BIGINT AS seconds_between
FROM clean_events AS intent
JOIN clean_events AS purchase USING (user_id, product_id)
WHERE intent.action_type = 'VOUT' AND purchase.action_type = 'ACHAT' AND seconds_between BETWEEN 0 AND 86400
