SELECT
    event_day,
    product_cat,
    (row_number() OVER (
        PARTITION BY event_day, product_cat ORDER BY nb_achat DESC, nb_events DESC, product_id
    ))::INT AS position,
    product_id, nb_events, nb_achat, revenue
FROM (
    SELECT
        timestamp_ts::DATE AS event_day,
        product_id,
        count(*) AS nb_events,
        count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
        coalesce(sum(earned), 0) AS revenue
    FROM clean_events
    GROUP BY ALL
)
LEFT JOIN listings USING (product_id)
WHERE nb_achat > 0
QUALIFY position <= 10
