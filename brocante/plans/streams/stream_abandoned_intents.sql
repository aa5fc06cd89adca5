SELECT user_id, product_id, intent_at, intent_at + INTERVAL 24 HOUR AS due_at, nb_intents
FROM (
    SELECT
        user_id,
        product_id,
        max(timestamp_ts) FILTER (action_type = 'VOUT') AS intent_at,
        max(timestamp_ts) FILTER (action_type = 'ACHAT') AS purchase_at,
        count(DISTINCT timestamp_ts) FILTER (action_type = 'VOUT') AS nb_intents
    FROM clean_events
    GROUP BY ALL
)
WHERE (purchase_at IS NULL OR purchase_at < intent_at)
    AND due_at <= (SELECT max(timestamp_ts) FROM clean_events)
