WITH cohorts AS (
    SELECT user_id, min(timestamp_ts)::DATE AS cohort_day, count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM clean_events
    GROUP BY user_id
)
SELECT
    cohort_day,
    (timestamp_ts::DATE - cohort_day)::INT AS day_offset,
    cohort_size,
    count(DISTINCT user_id) AS nb_active,
    count(DISTINCT user_id) FILTER (action_type = 'ACHAT') AS nb_buyers,
    nb_active / cohort_size AS retention
FROM clean_events
JOIN cohorts USING (user_id)
GROUP BY cohort_day, day_offset, cohort_size
