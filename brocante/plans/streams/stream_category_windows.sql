SELECT
    date_trunc('hour', timestamp_ts) AS window_start,
    coalesce(listings.product_cat, valid_events.product_cat) AS product_cat,
    count(*) AS nb_events,
    count(*) FILTER (action_type = 'AIME') AS nb_aime,
    count(*) FILTER (action_type = 'VOUT') AS nb_vout,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
    sum(earned) AS revenue
FROM valid_events
LEFT JOIN listings USING (product_id)
GROUP BY 1, 2
