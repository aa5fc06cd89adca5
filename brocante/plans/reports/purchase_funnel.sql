WITH likes AS (
    SELECT user_id, product_id, min(timestamp_ts) AS liked FROM clean_events WHERE action_type = 'AIME' GROUP BY ALL
),
intents AS (
    SELECT user_id, product_id, min(timestamp_ts) AS wanted
    FROM likes JOIN clean_events USING (user_id, product_id)
    WHERE action_type = 'VOUT' AND timestamp_ts >= liked
    GROUP BY ALL
),
purchases AS (
    SELECT user_id, product_id, min(timestamp_ts) AS bought
    FROM intents JOIN clean_events USING (user_id, product_id)
    WHERE action_type = 'ACHAT' AND timestamp_ts >= wanted
    GROUP BY ALL
)
SELECT
    product_cat,
    count(liked) AS nb_liked,
    count(wanted) AS nb_wanted,
    count(bought) AS nb_bought,
    nb_bought / nb_liked AS conversion,
    median(epoch(bought - liked)) AS median_seconds
FROM likes
LEFT JOIN intents USING (user_id, product_id)
LEFT JOIN purchases USING (user_id, product_id)
LEFT JOIN listings USING (product_id)
GROUP BY product_cat
