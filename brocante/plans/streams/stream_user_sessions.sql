WITH gaps AS (
    SELECT *, epoch(timestamp_ts - lag(timestamp_ts) OVER (PARTITION BY user_id ORDER BY timestamp_ts)) AS gap
    FROM clean_events
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY timestamp_ts) AS visit
    FROM gaps
)
SELECT
    user_id,
    min(timestamp_ts) AS session_start,
    max(timestamp_ts) AS session_end,
    count(*) AS nb_events,
    count(DISTINCT product_id) AS nb_products,
    count(*) FILTER (action_type = 'ACHAT') AS nb_achat,
    coalesce(sum(earned), 0) AS revenue
FROM numbered
GROUP BY user_id, visit
