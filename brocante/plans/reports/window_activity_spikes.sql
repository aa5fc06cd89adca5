WITH panes AS (
    SELECT time_bucket(INTERVAL 30 SECOND, timestamp_ts) AS pane, count(*) AS events
    FROM valid_events
    GROUP BY pane
)
SELECT window_start, window_end, nb_events, nb_achat, coalesce(sum(events), 0)::BIGINT AS previous_hour_events
FROM minute_activity
LEFT JOIN panes ON pane >= window_start - INTERVAL 1 HOUR AND pane < window_start
WHERE nb_events >= 10
GROUP BY window_start, window_end, nb_events, nb_achat
HAVING 20 * nb_events >= previous_hour_events
