SELECT
    seller_id,
    count(DISTINCT product_id) AS nb_products,
    count(DISTINCT user_id) AS nb_users,
    count(DISTINCT user_id) FILTER (action_type = 'ACHAT') AS nb_buyers,
    count(*) FILTER (action_type = 'AIME') AS nb_aime,
    count(*) FILTER (action_type = 'VOUT') AS nb_vout,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
    coalesce(sum(earned), 0) AS revenue,
    rank() OVER (ORDER BY nb_achat DESC) AS sales_rank
FROM clean_events
GROUP BY seller_id
