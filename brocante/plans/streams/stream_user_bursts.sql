SELECT
    user_id,
    window_start,
    window_end,
    count(*) AS nb_events,
    count(DISTINCT product_id) AS nb_products,
    count(*) FILTER (action_type = 'AIME') AS nb_aime
FROM windowed_events
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
