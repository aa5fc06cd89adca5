SELECT
    delivery,
    window_start,
    window_end,
    (sum(count(*)) OVER so_far)::BIGINT AS nb_events,
    (sum(count(*) FILTER (action_type = 'ACHAT')) OVER so_far)::BIGINT AS nb_achat
FROM punctual_events
GROUP BY delivery, window_start, window_end
WINDOW so_far AS (PARTITION BY window_start ORDER BY delivery)
