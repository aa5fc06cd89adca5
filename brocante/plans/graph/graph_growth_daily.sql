WITH arrivals AS (
    SELECT type AS kind, min(timestamp_ts)::DATE AS event_day FROM event_vertices GROUP BY type, id
    UNION ALL
    SELECT relationship, min(timestamp_ts)::DATE FROM event_edges GROUP BY src, dst, relationship
)
SELECT
    event_day,
    kind,
    count(arrivals.kind) AS nb_new,
    (sum(nb_new) OVER (PARTITION BY kind ORDER BY event_day))::BIGINT AS nb_total
FROM (
    SELECT event_day, unnest(['USER', 'PRODUCT', 'SELLER', 'AIME', 'VOUT', 'ACHAT', 'PROPOSE']) AS kind
    FROM (SELECT DISTINCT timestamp_ts::DATE AS event_day FROM clean_events)
)
LEFT JOIN arrivals USING (event_day, kind)
GROUP BY event_day, kind
