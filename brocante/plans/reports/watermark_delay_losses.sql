WITH clocked AS (
    SELECT
        earned,
        epoch(time_bucket(INTERVAL 30 SECOND, timestamp_ts)) + 30 AS first_end,
        epoch(max(timestamp_ts) OVER (
            ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS clock
    FROM valid_events
)
SELECT
    delay_seconds,
    count(first_end) AS nb_events,
    count(*) FILTER (missed = 2) AS nb_lost,
    count(*) FILTER (missed = 1) AS nb_half_lost,
    coalesce(sum(earned) FILTER (missed = 2), 0) AS lost_revenue
FROM (
    SELECT *, (first_end <= clock - delay_seconds)::INT + (first_end + 30 <= clock - delay_seconds)::INT AS missed
    FROM (VALUES (0), (30), (120), (600), (3600), (86400)) AS delays(delay_seconds)
    LEFT JOIN clocked ON true
)
GROUP BY delay_seconds
