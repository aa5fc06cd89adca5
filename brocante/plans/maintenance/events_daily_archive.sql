SELECT
    timestamp_ts::DATE AS event_day,
    count(*) AS nb_events,
    count(*) FILTER (landed_at::DATE > timestamp_ts::DATE) AS nb_landed_later,
    max(landed_at) AS last_landed_at,
    coalesce(sum(earned), 0) AS revenue
FROM clean_events
GROUP BY event_day
