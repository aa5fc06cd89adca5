SELECT
    landed_at::DATE AS landed_day,
    count(*) AS nb_rows,
    count(*) FILTER (class = 'time') AS nb_bad_timestamp,
    count(*) FILTER (class = 'action') AS nb_unknown_action,
    count(*) FILTER (class = 'ids') AS nb_windows_only,
    count(*) FILTER (class = 'clean') AS nb_clean,
    coalesce(sum(earned) FILTER (class = 'ids'), 0) AS windows_only_revenue,
    coalesce(sum(earned) FILTER (class = 'clean'), 0) AS clean_revenue
FROM (
    SELECT
        *,
        CASE
            WHEN timestamp_ts IS NULL THEN 'time'
            WHEN action_type IS NULL OR action_type NOT IN ('AIME', 'VOUT', 'ACHAT') THEN 'action'
            WHEN user_id IS NULL OR product_id IS NULL OR seller_id IS NULL THEN 'ids'
            ELSE 'clean'
        END AS class
    FROM timed_events
)
GROUP BY landed_day
