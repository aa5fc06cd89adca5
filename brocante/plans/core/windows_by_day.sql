SELECT
    time_bucket(INTERVAL 12 HOUR, timestamp_ts) - to_hours(back) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS nb_events,
    count(*) FILTER (action_type = 'AIME') AS nb_aime,
    count(*) FILTER (action_type = 'VOUT') AS nb_vout,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
    sum(earned) AS revenue
FROM valid_events, (VALUES (0), (12)) AS offsets(back)
GROUP BY ALL
