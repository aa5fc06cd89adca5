SELECT
    time_bucket(INTERVAL 30 SECOND, timestamp_ts) - to_seconds(back) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS nb_events,
    count(*) FILTER (action_type = 'AIME') AS nb_aime,
    count(*) FILTER (action_type = 'VOUT') AS nb_vout,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
    sum(earned) AS revenue
FROM feed_events, (VALUES (0), (30)) AS offsets(back)
WHERE is_valid
GROUP BY ALL
