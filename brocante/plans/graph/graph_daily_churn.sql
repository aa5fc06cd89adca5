WITH today AS (
    SELECT DISTINCT src, dst, relationship, timestamp_ts::DATE AS event_day, true AS is_there FROM event_edges
),
yesterday AS (SELECT src, dst, relationship, event_day + 1 AS event_day, true AS was_there FROM today)
SELECT
    event_day,
    relationship,
    count(*) FILTER (was_there IS NULL) AS nb_added,
    count(*) FILTER (was_there AND is_there) AS nb_kept,
    count(*) FILTER (is_there IS NULL) AS nb_removed
FROM today
FULL JOIN yesterday USING (src, dst, relationship, event_day)
GROUP BY ALL
