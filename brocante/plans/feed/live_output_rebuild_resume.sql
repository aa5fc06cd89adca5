WITH clocks AS (
    SELECT delivery, max(max(timestamp_ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM delivered_events
    GROUP BY delivery
),
windowed AS (
    SELECT
        delivery,
        time_bucket(INTERVAL 30 SECOND, timestamp_ts) + to_seconds(reach) AS window_end,
        coalesce(window_end <= clock - INTERVAL 2 MINUTE, false) AS is_late
    FROM delivered_events JOIN clocks USING (delivery), (VALUES (30), (60)) AS ends(reach)
),
clean AS (SELECT * FROM delivered_events WHERE is_clean)
SELECT
    step AS delivery,
    (SELECT count(*) FROM clean WHERE clean.delivery <= step) AS total_events,
    (SELECT count(DISTINCT id) FROM (SELECT clean.delivery AS since, unnest([user_id, product_id, seller_id]) AS id FROM clean)
        WHERE since <= step) AS vertex_count,
    (SELECT count(DISTINCT (user_id, product_id, action_type)) + count(DISTINCT (seller_id, product_id))
        FROM clean WHERE clean.delivery <= step) AS edge_count,
    count(DISTINCT window_end) AS window_count,
    count(window_end) AS window_events
FROM (VALUES (1), (2), (3), (4)) AS steps(step)
LEFT JOIN windowed ON windowed.delivery <= step AND (NOT is_late OR 3 BETWEEN windowed.delivery AND step)
GROUP BY step
