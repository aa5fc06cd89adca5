WITH clean AS (SELECT * FROM delivered_events WHERE is_clean),
edges AS (
    SELECT *, row_number() OVER (PARTITION BY delivery ORDER BY src, dst, relationship) AS position
    FROM (
        SELECT delivery, user_id AS src, product_id AS dst, action_type AS relationship FROM clean
        UNION
        SELECT delivery, seller_id, product_id, 'PROPOSE' FROM clean
    )
),
sizes AS (
    SELECT
        delivery,
        count(DISTINCT id) AS vertex_count,
        max(position) AS edge_count,
        count(DISTINCT id) FILTER (position <= 100) AS node_count
    FROM (SELECT delivery, position, unnest([src, dst]) AS id FROM edges)
    GROUP BY delivery
),
totals AS (SELECT delivery, count(*) AS total_events, coalesce(sum(earned), 0) AS revenue FROM clean GROUP BY delivery),
clocks AS (
    SELECT delivery, time_bucket(INTERVAL 30 SECOND, max(max(timestamp_ts)) OVER (ORDER BY delivery)) AS newest_window_start
    FROM delivered_events
    GROUP BY delivery
)
SELECT * FROM totals JOIN sizes USING (delivery) JOIN clocks USING (delivery)
UNION ALL
SELECT 0, 0, 0, 0, 0, 0, NULL
