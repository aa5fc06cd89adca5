SELECT
    user_id,
    seller_id,
    count(*) AS nb_achat,
    count(DISTINCT product_id) AS nb_products,
    coalesce(sum(price), 0) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY seller_id) AS seller_share,
    (SELECT count(DISTINCT seller_id) FROM clean_events WHERE user_id = e.user_id) = 1 AS only_seller
FROM clean_events AS e
WHERE action_type = 'ACHAT'
GROUP BY user_id, seller_id
