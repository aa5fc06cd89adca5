SELECT
    window_start,
    window_end,
    count(*) AS nb_events,
    count(*) FILTER (action_type = 'AIME') AS nb_aime,
    count(*) FILTER (action_type = 'VOUT') AS nb_vout,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
    sum(earned) AS revenue
FROM punctual_events
GROUP BY ALL
